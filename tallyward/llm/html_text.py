"""Extract the main text of web pages using line-block text density.

Stripping the markup leaves a sequence of lines, with blank lines between sections. Line lengths
summed over a sliding window rise sharply where body text starts and drop to zero where it ends.
The main text lies between those points (Chen's line-block distribution function, 2010).
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.llm.documents import repartition_if_small, sanitize_text

# HTML elements grouped by layout role.
_SECTION_TAGS = frozenset(
    "article aside body center div footer form header main nav section".split()
)
_BLOCK_TAGS = _SECTION_TAGS | frozenset(
    "address blockquote caption dd details dialog dl dt fieldset figcaption figure "
    "h1 h2 h3 h4 h5 h6 hr li menu ol p pre summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CLOSED_BY_SIBLING = frozenset("dd dt li td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template "
    "video".split()
)

# Keywords in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe widget".split()
)
# These words indicate a wrapper element rather than boilerplate, as in "has-sidebar".
_QUALIFIERS = frozenset("category has no tag with without".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(frozen=True)
class LineBlockConfig:
    """Window size and density threshold for line-block extraction.

    A block is ``window`` lines. The threshold is ``surge_chars`` characters per block, or the size
    of the densest block if that is lower. Every region that reaches the threshold is kept,
    regardless of the length of other regions.
    """

    window: int = 3
    surge_chars: int = 80


def extract_main_text(
    pages: DataFrame, column: str = "html", config: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Replace the HTML column with ``text`` and ``n_chars``, overwriting them if they exist.

    Removes markup, scripts, styles, hidden elements and anything marked as a menu, header, footer,
    sidebar, notice, advert, form or comment. Link-heavy lines outside articles have zero weight, as
    do all non-article lines if the page has an article. Character references are decoded,
    whitespace is collapsed, and lines are joined with a single space.

    Pages that are null, empty or have no main text produce an empty string. Unclosed and unmatched
    tags are tolerated. Returns one row per input row, with all other columns unchanged.
    """

    @F.arrow_udf("string")
    def line_block_text(sources: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(source.as_py(), config) for source in sources], pa.string()
        )

    extracted_df = repartition_if_small(pages).withColumn(
        "text", line_block_text(sanitize_text(column))
    )
    return extracted_df.drop(*{column} - {"text"}).withColumn(
        "n_chars", F.length("text").cast("long")
    )


class _Line(NamedTuple):
    text: str = ""
    weight: int = 0
    in_article: bool = False


def main_text(source: str, config: LineBlockConfig = LineBlockConfig()) -> str:
    """Extract the main text from a single HTML page."""
    lines = _LineExtractor(config.window).strip(source)
    has_article = any(line.in_article for line in lines)
    weights = [line.weight if line.in_article == has_article else 0 for line in lines]
    prefix_sums = [0, *accumulate(weights + [0] * (config.window - 1))]
    block_sums = [
        end - start for start, end in zip(prefix_sums, prefix_sums[config.window :])
    ]
    threshold = max(1, min(config.surge_chars, max(block_sums, default=0)))

    # A region starts at its first weighted line, to include the heading, and ends at zero density.
    regions = []
    for _, run in groupby(range(len(block_sums)), lambda block: block_sums[block] > 0):
        run = list(run)
        if max(block_sums[block] for block in run) >= threshold:
            regions.append(
                slice(next(line for line in run if weights[line]), run[-1] + 1)
            )
    return " ".join(
        line.text for region in regions for line in lines[region] if line.text
    )


class _Element(NamedTuple):
    name: str
    first_line: int = 0
    is_dropped: bool = False
    in_link: bool = False
    in_article: bool = False
    block: str = ""


class _LineExtractor:
    """Parses one HTML page into text lines, with ``gap`` blank lines between sections."""

    def __init__(self, gap: int):
        self.gap = gap
        self.lines: list[_Line] = []
        self.breaks: set[int] = set()
        self.open = [_Element("")]
        self.open_names = Counter()
        self.pieces: list[str] = []
        self.link_chars = 0

    def strip(self, source: str) -> list[_Line]:
        position = 0
        for markup in _MARKUP.finditer(source):
            self._text(source[position : markup.start()])
            position = markup.end()
            _, closing_slash, name, attributes = markup.groups()
            if closing_slash:
                self._end(name.lower())
            elif name:
                self._start(name.lower(), attributes)
        self._text(source[position:])
        self._end_line()
        while len(self.open) > 1:
            self._end(self.open[-1].name)

        padded_lines = []
        for index, line in enumerate(self.lines):
            padded_lines += (
                [*[_Line()] * self.gap, line] if index in self.breaks else [line]
            )
        return padded_lines

    def _text(self, text: str) -> None:
        if text and not self.open[-1].is_dropped:
            self.pieces.append(html.unescape(text))
            self.link_chars += len(self.pieces[-1].strip()) * self.open[-1].in_link

    def _end_line(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            in_article = self.open[-1].in_article
            is_link_heavy = 2 * self.link_chars > len(text) and not in_article
            self.lines.append(
                _Line(text, 0 if is_link_heavy else len(text), in_article)
            )
        self.pieces, self.link_chars = [], 0

    def _start(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self._end("p")
            if name in _CLOSED_BY_SIBLING and self.open[-1].block == name:
                self._end(name)
        elif name == "br":
            self._end_line()
        if name in _VOID_TAGS or (attributes.endswith("/") and name != "a"):
            return
        parent = self.open[-1]
        is_article_header = parent.in_article and name == "header"
        is_dropped = name not in ("html", "body", "main") and (
            parent.is_dropped
            or (not is_article_header and _is_boilerplate(name, attributes))
        )
        in_link = parent.in_link or (name == "a" and "href" in attributes.lower())
        in_article = parent.in_article or name == "article"
        block = name if name in _BLOCK_TAGS else parent.block
        self.open.append(
            _Element(name, len(self.lines), is_dropped, in_link, in_article, block)
        )
        self.open_names[name] += 1

    def _end(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_line()
        while self.open_names[name]:
            element = self.open.pop()
            self.open_names[element.name] -= 1
            # Treat single-line sections as paragraphs, and never insert breaks within an article.
            is_section = (
                element.name in _SECTION_TAGS
                and len(self.lines) > element.first_line + 1
            )
            if (is_section or element.name == "article") and not self.open[
                -1
            ].in_article:
                self.breaks |= {element.first_line, len(self.lines)}
            if element.name == name:
                return


def _is_boilerplate(name: str, attributes: str) -> bool:
    if name in _BOILERPLATE_TAGS:
        return True
    for attribute, value in _ATTRIBUTE.findall(attributes.lower()):
        if attribute == "hidden" or (attribute == "style" and _INVISIBLE.search(value)):
            return True
        if attribute in ("class", "id", "role"):
            labels = (set(re.findall("[a-z]+", label)) for label in value.split())
            if any(
                words & _BOILERPLATE_KEYWORDS and not words & _QUALIFIERS
                for words in labels
            ):
                return True
    return False
