"""URL building and HTML poster extraction for the metadata site."""

import re
from collections import Counter
from contextlib import suppress
from html import unescape
from html.entities import html5
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import col, concat, concat_ws, lit, pandas_udf, when

BASE_URL = "https://movies.example"

# CSS classes of the poster's container element.
_POSTER_CLASSES = {"image_content", "backdrop"}

# HTML elements that have no content and no end tag.
_VOID_ELEMENTS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)

_CHAR_REF_PATTERN = re.compile(
    r"&(#[0-9]{1,20};?|#[xX][0-9a-fA-F]+;?|[0-9a-zA-Z]+[;=]?)"
)


def movie_url(meta_id_col: str, site: str = BASE_URL) -> Column:
    """Build a movie's page URL, falling back to the site's movie index if the ID is null."""
    return concat_ws("", lit(f"{site}/movie/"), col(meta_id_col).cast("string"))


class _StopParsing(Exception):
    """Raised to stop parsing a page early."""


class _PosterParser(HTMLParser):
    """Captures the attributes of the first image inside a poster container, then stops."""

    def __init__(self):
        super().__init__()
        self.image: dict | None = None
        self._open: list[str] = []
        self._n_open = Counter()
        self._holder_depth: int | None = None

    def handle_starttag(self, tag, attrs):
        attributes = dict(reversed(attrs))
        if tag == "img" and self._holder_depth is not None:
            self.image = attributes
            raise _StopParsing
        if tag not in _VOID_ELEMENTS:
            classes = re.split(
                r"[ \t\n\f\r]", _unescape_attribute(attributes.get("class") or "")
            )
            if self._holder_depth is None and _POSTER_CLASSES.issubset(classes):
                self._holder_depth = len(self._open)
            self._open.append(tag)
            self._n_open[tag] += 1

    def handle_endtag(self, tag):
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            closed_tag = self._open.pop()
            self._n_open[closed_tag] -= 1
        if self._holder_depth is not None and len(self._open) <= self._holder_depth:
            self._holder_depth = None

    def parse_marked_section(self, i, report=True):
        """Treat ``<![...>`` as a comment, as browsers do, rather than fail on unknown sections."""
        return self.parse_bogus_comment(i, report)


def _unescape_attribute(value: str) -> str:
    """Decode character references by attribute rules: ``&copy=2`` and ``&region`` stay literal."""

    def decode(match: re.Match) -> str:
        name = match[1]
        return unescape(match[0]) if name[0] == "#" else html5.get(name, match[0])

    return _CHAR_REF_PATTERN.sub(decode, value)


def _extract_poster_path(html: str) -> str | None:
    parser = _PosterParser()
    # HTMLParser unescapes attributes by the rules for text. Escape "&" to preserve the raw values.
    with suppress(_StopParsing):
        parser.feed(html.replace("&", "&amp;"))
    return _unescape_attribute((parser.image or {}).get("data-src") or "") or None


def _extract_poster_paths(pages: pd.Series) -> pd.Series:
    return pages.map(_extract_poster_path, na_action="ignore")


def poster_url(html: Column | str, site: str = BASE_URL) -> Column:
    """Extract the poster URL from a page, or return null if there is none.

    A regular expression cannot handle nested elements, so this uses an HTML parser in a pandas UDF.
    Only pages that may contain both classes, literally or via character references, are parsed.
    """
    html = col(html) if isinstance(html, str) else html
    has_both_classes = html.contains("image_content") & html.contains("backdrop")
    candidate_html = when(has_both_classes | html.rlike("&(?:#|lowbar|UnderBar)"), html)
    return concat(
        lit(site), pandas_udf(_extract_poster_paths, "string")(candidate_html)
    )
