"""Counting elements in stored HTML pages with regular expressions.

Pages are scanned where they are stored; nothing is parsed into a DOM.  Inert
markup (comments, script and style bodies) is removed first, then start tags
are matched with their attribute list, so an attribute counts only when its
whole name matches and its quoted value holds the phrase.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comments, script and style elements, whichever starts first; an unclosed one
# runs to the end of the page.
INERT_MARKUP = (
    r"(?is)<!--.*?(?:-->|$)"
    r"|<script\b[^>]*>.*?(?:</script\s*>|$)"
    r"|<style\b[^>]*>.*?(?:</style\s*>|$)"
)

# One attribute of a start tag: a name, optionally '=' and a quoted or bare value.
_ATTRIBUTE = r"""[^\s"'>/=]+(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'=<>`]+))?"""


def _literal(text: str) -> str:
    """Regular-expression text matching ``text`` literally (Java and RE2 syntax)."""
    return re.sub(r"([\\.^$|?*+()\[\]{}\-/<>=!:#&'\"])", r"\\\1", text)


def element_pattern(tag: str, attribute: str, phrase: str) -> str:
    """Pattern for a start tag ``tag`` with attribute ``attribute`` whose quoted value contains ``phrase``.

    Tag and attribute names match in any case; the phrase is case-sensitive.
    """
    tag_re, attr_re, phrase_re = _literal(tag), _literal(attribute), _literal(phrase)
    return (
        rf"<(?i:{tag_re})(?=[\s/>])"
        rf"(?:\s+{_ATTRIBUTE})*?"
        rf"\s+(?i:{attr_re})\s*=\s*"
        rf"""(?:"[^"]*{phrase_re}[^"]*"|'[^']*{phrase_re}[^']*')"""
    )


def strip_inert_markup(html: Column) -> Column:
    """The page without comments and without the bodies of script and style elements."""
    return F.regexp_replace(html, INERT_MARKUP, " ")


def count_matching_elements(html: Column, tag: str, attribute: str, contains: str) -> Column:
    """Number of ``tag`` elements whose ``attribute`` contains ``contains``; 0 for none.

    There is no upper limit and a null page counts 0.
    """
    pattern = element_pattern(tag, attribute, contains)
    counted = F.regexp_count(strip_inert_markup(html), F.lit(pattern))
    return F.coalesce(counted, F.lit(0)).cast("long")
