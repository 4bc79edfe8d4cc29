"""Synthetic websites whose layouts make article content hard to separate from boilerplate."""

from __future__ import annotations

import random

from tests.llm.made_up import generate_text

MENU = "<div><a href=/>Home</a> <a href=/about>About</a></div>"
TERMS = "Our terms apply to every visit. " * 60
COMMENT_TEMPLATE = "<div><div>{name}</div><p>{said}</p></div>"


class PageBuilder:
    """Builds the HTML blocks of one page and records the expected article text."""

    def __init__(self, host: str, number: int) -> None:
        self.rng = random.Random(f"{host}{number}")
        self.number = number
        self.article = []

    def block(self, tag: str, text: str | int = 30) -> str:
        """Render and record an article block from literal text or a count of random words."""
        self.article.append(text if isinstance(text, str) else self.noise(text))
        return f"<{tag}>{self.article[-1]}</{tag.split()[0]}>"

    def noise(self, num_words: int) -> str:
        return generate_text(self.rng, num_words)

    def some(self, render, min_count: int = 1, max_count: int = 4) -> str:
        return "".join(render() for _ in range(self.rng.randint(min_count, max_count)))

    def paragraphs(self, min_count: int = 1) -> str:
        return self.some(lambda: self.block("p"), min_count)

    def post(self, min_paragraphs: int = 1) -> str:
        return self.block("h1", 5) + self.paragraphs(min_paragraphs)

    def sections(self, tag: str) -> str:
        def render_section() -> str:
            slug = self.noise(3).replace(" ", "-")
            return f"<{tag} id={slug}>{self.block('h2', 3)}{self.paragraphs()}</{tag}>"

        return self.some(render_section, 1, 6)

    def comments(self, template: str, min_count: int = 6) -> str:
        return self.some(
            lambda: template.format(name=self.noise(2), said=self.noise(60)),
            min_count,
            6,
        )

    def any_block(self) -> str:
        kind = self.rng.choice(
            ["p", "p", "h2", "h3", "pre", "blockquote", "ul", "figure", "ad"]
        )
        if kind == "ad":
            return f"<div class=ad-slot>{self.noise(9)}</div>"
        inner_tag = {"ul": "li", "figure": "figcaption"}.get(kind)
        return (
            f"<{kind}>{self.block(inner_tag, 6)}</{kind}>"
            if inner_tag
            else self.block(kind, 12)
        )

    def code(self) -> str:
        self.article.append(f"x = {self.number} # why")
        spans = (
            "<span class=hljs-comment>#</span> <span class='token comment'>why</span>"
        )
        return f"<pre><code>x = {self.number} {spans}</code></pre>"

    def recipe(self) -> str:
        return (
            f"{self.block('h1', 4)}{self.block('h2', 'Ingredients')}"
            f"<ul>{self.block('li', 3)}{self.block('li', 'A pinch of salt')}</ul>"
            f"{self.block('p', 'Preheat the oven.')}{self.block('h2', 'Method')}{self.paragraphs()}"
            f"<table><tr>{self.block('th', 'Energy')}{self.block('th', 'Fat')}"
            f"<tr>{self.block('td', f'{self.number} kJ')}{self.block('td', 'none')}</table>"
        )

    def near_copy(self) -> str:
        texts = [generate_text(random.Random(seed), 30) for seed in range(5)]
        texts[1 + self.number % 4] += f" edit{self.number}"
        return "".join(map(self.block, ["h1", *"pppp"], texts))


HOST_TEMPLATES = {
    "notice-with-a-variant": lambda p: (
        f"{MENU}<div>{p.post()}</div><div><p>{TERMS}{'Really.' * (p.number == 2)}</p></div>"
    ),
    "untitled-with-a-notice": lambda p: (
        f"{MENU}<div>{p.paragraphs()}</div><div><p>{TERMS}</p></div>"
    ),
    "sidebar-in-the-name-around": lambda p: (
        f"<div class=content-sidebar-wrap><article>{p.block('h2', 5)}{p.paragraphs()}</article>"
        f"<div class=sidebar><p>{p.noise(300)}</p></div></div>"
    ),
    "comments-in-the-name": lambda p: (
        f"{p.block('h1', 5)}<article class='post comments-open'>{p.paragraphs()}</article>"
        f"<div id=comments><article><p>{p.noise(300)}</p></article></div>"
    ),
    "social-policy": lambda p: (
        f"<article>{p.post()}<section id=social-policy>{p.block('h2', 'Social policy')}"
        f"{p.paragraphs()}</section><section class=cookie-recipes>{p.paragraphs()}</section>"
        f"<div class=social-links>{p.noise(4)}</div><div class=promo-teaser>{p.noise(9)}</div>"
        f"<div class=related-coverage><h3>Read on</h3><p>{p.noise(20)}</p></div></article>"
    ),
    "source-code": lambda p: f"<article>{p.post()}{p.code()}</article>",
    "marked-recipes": lambda p: f"{MENU}<article>{p.recipe()}</article>",
    "unmarked-recipes": lambda p: f"{MENU}<div>{p.recipe()}</div><div><p>{TERMS}</p></div>",
    "notices-in-the-article": lambda p: (
        f"<article><p>We may earn a commission.</p>{p.post()}<div>Story continues below</div>"
        f"{p.paragraphs()}<ul><li><a href=/x>Share</a></ul><p>{TERMS}</p></article>"
    ),
    "thread-after-the-post": lambda p: (
        f"<div class=post>{p.block('h1', 5)}{p.block('p', 12)}</div>"
        f"<div class=thread>{p.comments('<div><p>{said}</p></div>')}</div>"
    ),
    "thread-in-the-post": lambda p: (
        f"{MENU}<div>{p.block('h1', 5)}{p.block('p', 12)}<div><h3>Replies</h3><div>"
        f"{p.comments(COMMENT_TEMPLATE, 2)}</div></div></div>"
    ),
    "nested-comments": lambda p: (
        f"<article>{p.post()}<section>{p.comments('<article><p>{said}</article>')}</section>"
    ),
    "steps": lambda p: (
        f"<div>{p.post()}<div>"
        + "".join(
            f"<div>{p.block('h4', f'Step {n}')}{p.block('p')}</div>" for n in range(4)
        )
        + "</div></div>"
    ),
    "body-of-blocks": lambda p: (
        f"{MENU}<div class=hero>{p.block('h1', 5)}{p.block('p', 12)}</div><div class=body>"
        f"{p.some(lambda: '<div class=text>' + p.block('p') + '</div>', 3, 7)}</div>"
    ),
    "long-teasers": lambda p: f"<div>{p.post(2)}</div><div><p>{p.noise(900)}</p></div>",
    "site-name": lambda p: (
        f"<div><h1>The Site</h1><p>Since 1901</p></div>"
        f"<article>{p.block('h2', 5)}{p.paragraphs()}</article>"
    ),
    "site-name-on-top": lambda p: (
        f"<h1>The Site</h1><article>{p.block('h2', 5)}{p.paragraphs()}</article><p>{TERMS}</p>"
    ),
    "flat": lambda p: f"{MENU}<h1>The Site</h1>{p.block('h2', 5)}{p.paragraphs(2)}<p>{TERMS}</p>",
    "bare-thread": lambda p: (
        f"<div>{p.block('h1', 5)}{p.block('p', 3)}</div>"
        f"<div class=thread>{p.comments('<p>{said}</p>')}</div>"
    ),
    "unnamed-thread": lambda p: (
        f"{MENU}<div>{p.block('h1', 5)}{p.block('p', 15)}</div>"
        f"<ol>{p.comments('<li><b>{name}</b> {said}', 2)}</ol>"
    ),
    "comments-beside-the-post": lambda p: f"{MENU}<div>{p.post()}</div>{p.comments(COMMENT_TEMPLATE, 0)}",
    "comments-end-the-post": lambda p: f"<div>{p.post()}<h3>Said</h3>{p.comments(COMMENT_TEMPLATE, 1)}</div>",
    "adverts-take-turns": lambda p: (
        f"<div><p>{p.rng.choice(['Buy hats. ', 'Buy cars. ', 'Buy cats. ']) * 60}</p></div>"
        f"<div>{p.post(2)}</div>"
    ),
    "paper": lambda p: (
        f"<div>{p.post()}<div id=discussion>{p.block('h2', 'Discussion')}{p.paragraphs()}</div>"
    ),
    "lead-before-blocks": lambda p: (
        f"<div>{p.block('h1', 5)}{p.block('p', 20)}{p.block('p', 3)}</div>"
        f"<article>{p.some(lambda: '<div>' + p.block('p') + '</div>', 2, 7)}</article>"
    ),
    "lead-before-body": lambda p: (
        f"<div>{p.block('h1', 5)}{p.block('p', 9)}{p.block('p', 3)}</div>"
        f"<div>{p.paragraphs(3)}</div>"
    ),
    "near-copies": lambda p: f"{MENU}<div>{p.near_copy()}</div><div><p>{TERMS}</p></div>",
    "section-ids": lambda p: f"{MENU}<main>{p.block('h1', 5)}{p.sections('section')}</main>",
    "div-ids": lambda p: f"{MENU}<div>{p.post()}{p.sections('div')}</div>",
    "free-form": lambda p: f"<article>{p.block('h1', 5)}{p.some(p.any_block, 1, 25)}</article>",
}


def generate_pages(host: str, num_pages: int):
    """Yield the URL, HTML and expected article text of each page."""
    for number in range(num_pages):
        html = HOST_TEMPLATES[host](page := PageBuilder(host, number))
        yield f"https://{host}.example/{number}", html, "\n".join(page.article)
