"""Alternating least squares (ALS) on the observed purchases.

Each epoch updates the customer factors, then the product factors, by ridge regression of their
ratings on the other side's factors. The regularisation penalty is either constant or scaled by each
factor vector's number of ratings. MLlib's ALS supports only the scaled penalty, accepts no initial
factors, reports no loss and processes all ratings of a best-selling product in a single task.

`training` is the entry point. It selects one of two equivalent execution strategies: `by_broadcast`
when the catalogue fits in each task's memory, and `by_joins` otherwise.
"""
