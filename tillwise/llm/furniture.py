"""Detect boilerplate HTML elements from their tag, class names and id."""

from __future__ import annotations

import re

# `FURNITURE` is unambiguous boilerplate: ``<nav>``, ``class="share-bar"``.
# `SUSPECT` mixes boilerplate and other words: ``class="content-sidebar-wrap"``, ``"comments-open"``.
NEUTRAL, SUSPECT, FURNITURE = "", "~", "!"

# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "disqus foot footer gdpr header login masthead menu menubar modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply respond share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Generic words that only describe an element's position, shape or parent.
_LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box button buttons col column container cta entry "
    "form global icons inline inner item items label left link links list main outer page panel "
    "post posts primary reader right row secondary section site slot stories text thread title top "
    "unit user wrap wrapper".split()
)
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_GENERATED_NAME = re.compile("[0-9]+[a-zA-Z]")


def classify_element(
    tag: str, classes: str, element_id: str, allow_header: bool
) -> str:
    """Classify an element as `FURNITURE`, `SUSPECT` or `NEUTRAL`.

    Ids are often derived from heading text, so an id alone never yields `SUSPECT`.
    """
    if tag in _BOILERPLATE_TAGS or (tag == "header" and not allow_header):
        return FURNITURE
    if not classes.strip() and not element_id:
        return NEUTRAL
    keywords = _BOILERPLATE_WORDS - {"header"} if allow_header else _BOILERPLATE_WORDS
    class_matches = [
        words for words in map(words_of, classes.split()) if words & keywords
    ]
    id_matches = [
        words for words in map(words_of, element_id.split()) if words & keywords
    ]
    if any(words - keywords <= _LAYOUT_WORDS for words in class_matches + id_matches):
        return FURNITURE
    return SUSPECT if class_matches else NEUTRAL


def words_of(name: str) -> set[str]:
    """Split a class or id into lowercase words. Generated and modifier names yield none."""
    if name.startswith(_MODIFIER_PREFIXES) or _GENERATED_NAME.search(name):
        return set()
    return {word.lower() for word in _NAME_WORD.findall(name)}
