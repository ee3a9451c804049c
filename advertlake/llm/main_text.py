"""The main text of a web page, without menus, adverts and other surroundings.

The standard library's parser sends its events once through a small state: blocks
of text are collected with the number of tags met on the way. Whatever stands in
elements that never hold an article (navigation, scripts, asides, ...) is left out.
So are forms and elements whose class or id names a surrounding (advert, comments,
cookie notice, ...), unless they turn out to enclose the article or most of the
text, as a wrapper called "has-sidebar" does. Where the page marks its article, the text inside is taken. Other pages are
judged by text-to-tag ratio: each block's characters per tag, smoothed with a
Gaussian over neighbouring blocks, and blocks above the threshold are content.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import lru_cache
from html.parser import HTMLParser
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from advertlake.llm.words import slices, utf8

#: Elements without content of their own.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that begin and end a block of text.
BLOCK = frozenset("address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure footer form "
                  "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements that never hold article text.
SURROUNDING = frozenset("aside audio button canvas datalist dialog embed footer head iframe input label menu nav noscript object "
                        "option script select style svg template textarea title video".split())
#: Elements that end by themselves when a block begins or their parent ends.
LOOSE = frozenset("b big em font i li p small span strong td th tr u dd dt option".split())
#: Elements that a start tag ends if they are still open, and the elements beyond which it ends none.
ENDS = ({tag: (frozenset(["p"]), frozenset("button caption object table td template th".split())) for tag in BLOCK - set(
            "body br caption dd dt html legend li tbody td tfoot th thead tr".split())}
        | {"li": (frozenset(["li", "p"]), frozenset("menu ol table td th ul".split()))}
        | {tag: (frozenset(["dd", "dt", "p"]), frozenset("dl table td th".split())) for tag in ("dd", "dt")}
        | {tag: (frozenset(["td", "th"]), frozenset(["table"])) for tag in ("td", "th")}
        | {"tr": (frozenset(["td", "th", "tr"]), frozenset(["table"]))}
        | {tag: (frozenset("tbody td tfoot th thead tr".split()), frozenset(["table"])) for tag in ("tbody", "tfoot", "thead")})
NO_WORDS, FORM = frozenset(), frozenset(["form"])
#: Words in a class, id or role that mark a surrounding.
WORDS = (r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu|modal|nav\w*|newsletter|"
         r"notice|pagination|popup|promo\w*|related|replies|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)")
SURROUNDING_WORD = re.compile(rf"(?<![^\s_-]){WORDS}(?![^\s_-])", re.I)
#: Names that say nothing but that.
SURROUNDING_NAME = re.compile(rf"(?:(?:article|entry|page|post|site)[_-])?{WORDS}(?:[_-](?:area|bar|box|buttons?|links?|list|posts|section|thread))?", re.I)
#: Sections of reader comments go whatever their length, but an element may also say whether there are any.
COMMENTS = frozenset("comment comments disqus replies".split())
COMMENT_STATE = re.compile(r"\S*(?:has|no|with|without)[_-](?:comments?|replies)\S*|\S*(?:comments?|replies)[_-](?:open|closed|enabled|disabled|off|on)(?!\S)", re.I)
#: Elements of running text. Their names tell what a paragraph is about as often as what it is ("share price"),
#: so only adverts, notices and single comments count; within a line, not even comments.
PARAGRAPH = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 p pre td th".split())
INLINE = frozenset("b code em i span strong".split())
INLINE_WORDS = frozenset("ad ads advert advertisement advertising banner consent cookie cookies notice promo promotion sponsor sponsored".split())
#: Standard deviation of the smoothing, in blocks.
SMOOTHING = 1.0


@lru_cache(4096)
def surrounding_words(names: str, tag: str = "div") -> tuple[frozenset[str], bool]:
    """Words of a class, id or role that mark a surrounding, and whether one of its names says nothing else."""
    names = COMMENT_STATE.sub(" ", names)
    words = frozenset(word.lower() for word in SURROUNDING_WORD.findall(names))
    if tag in PARAGRAPH or tag in INLINE:
        words &= INLINE_WORDS | (COMMENTS if tag in PARAGRAPH else NO_WORDS)
    return words, bool(words) and (bool(words & COMMENTS) or any(map(SURROUNDING_NAME.fullmatch, names.split())))


class _Span:
    """An element's pieces of text; for one that may be a surrounding, the words that say so."""
    __slots__ = ("start", "end", "article", "words", "sure")

    def __init__(self, start: int, article: _Span | None, words: frozenset[str] = NO_WORDS, sure: bool = False):
        self.start, self.end, self.article, self.words, self.sure = start, -1, article, words, sure


class _Blocks(HTMLParser):
    """Collects pieces of text, where blocks end, and what may be a surrounding."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self._pieces: list[str] = []
        self._ends: list[tuple[int, int, bool]] = []  # pieces and tags up to a block's end, inside the marked article
        self._open: list[tuple[str, bool, _Span | None, bool]] = []  # element, hides its content, its span, is the marked article
        self._often: defaultdict[str, int] = defaultdict(int)  # open elements by name
        self._articles: list[_Span] = []
        self._doubtful: list[_Span] = []
        self._article: _Span | None = None
        self._hidden = self._tags = 0

    def end_block(self) -> None:
        if len(self._pieces) > (self._ends[-1][0] if self._ends else 0):
            self._ends.append((len(self._pieces), self._tags, self._article is not None))

    def handle_starttag(self, tag, attrs):
        self._tags += 1
        if tag in BLOCK:
            self.end_block()
            if tag in ENDS:
                ended, beyond = ENDS[tag]
                for name in ended:
                    if self._often[name]:
                        self._end_open(ended, beyond)
                        break
        if tag in VOID:
            return
        hides = tag in SURROUNDING or tag == "header" and self._article is None
        marked = tag in ("article", "main")
        words, sure = FORM if tag == "form" else NO_WORDS, False
        for name, value in attrs:
            if name in ("class", "id", "role") and value and not marked and tag not in ("html", "body"):
                more, whole = surrounding_words(value, tag if tag in PARAGRAPH or tag in INLINE else "div")
                if more:
                    words, sure = words | more, sure or whole
            elif name == "hidden" or name == "aria-hidden" and value == "true":
                hides = True
        span = None
        if words and not self._hidden:
            span = _Span(len(self._pieces), self._article, words, sure)
            self._doubtful.append(span)
        outermost = marked and self._article is None
        if outermost:
            span = self._article = _Span(len(self._pieces), None)
            self._articles.append(span)
        self._open.append((tag, hides, span, outermost))
        self._often[tag] += 1
        self._hidden += hides

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def _close(self, at: int) -> None:
        for tag, hides, span, outermost in self._open[at:]:
            self._often[tag] -= 1
            self._hidden -= hides
            if span:
                span.end = len(self._pieces)
            if outermost:
                self._article = None
        del self._open[at:]

    def _end_open(self, ended: frozenset[str], beyond: frozenset[str]) -> None:
        """Close elements whose end tag was left out."""
        found = None
        for at in range(len(self._open) - 1, -1, -1):
            tag = self._open[at][0]
            if tag in ended:
                found = at
            elif tag in beyond or tag in BLOCK and tag not in LOOSE:
                break
        if found is not None:
            self._close(found)

    def handle_endtag(self, tag):
        self._tags += 1
        if tag in BLOCK:
            self.end_block()
        if not self._often[tag]:
            return
        # Close up to the matching element; a stray end tag closes nothing beyond loose elements.
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at][0] == tag:
                self._close(at)
                return
            if tag in LOOSE and self._open[at][0] not in LOOSE:
                return

    def handle_data(self, data):
        if not self._hidden:
            self._pieces.append(data)

    def _surroundings(self) -> list[_Span]:
        """The doubtful elements that enclose neither the article nor most of the text."""
        sizes = [len(piece.strip()) for piece in self._pieces]
        upto = [0, *accumulate(sizes)]

        def size(span: _Span | None) -> int:
            return upto[span.end] - upto[span.start] if span else upto[-1]

        def holds_article(span: _Span) -> bool:
            # A teaser in a sidebar can be marked as an article too, but is a small part of the page.
            return bool(article) and span.start <= article.start and article.end <= span.end and 4 * size(article) >= upto[-1]
        article = max(self._articles, key=size, default=None)
        sure = [span for span in self._doubtful if span.sure and not holds_article(span)]
        for span in sure:
            if size(span):
                sizes[span.start:span.end] = [0] * (span.end - span.start)
        if not any(sizes):
            return []  # nothing else on the page
        if len(sure) == len(self._doubtful):
            return sure
        upto = [0, *accumulate(sizes)]
        article = max(self._articles, key=size, default=None)
        unsure = [span for span in self._doubtful if not span.sure and not holds_article(span) and 2 * size(span) <= size(span.article)]
        # Page builders wrap each paragraph in a "widget": together these hold most of the text.
        together: Counter[tuple[_Span | None, str]] = Counter()
        reached: dict[tuple[_Span | None, str], int] = {}
        for span in unsure:
            for key in ((span.article, word) for word in span.words):
                if span.start >= reached.get(key, 0):
                    together[key] += size(span)
                    reached[key] = span.end
        return sure + [span for span in unsure if all(2 * together[span.article, word] <= size(span.article) for word in span.words)]

    def blocks(self) -> list[tuple[str, int, bool]]:
        """(text, tags, inside the marked article) per block of text outside of surroundings."""
        self.end_block()
        self._close(0)
        pieces = self._pieces
        if self._doubtful:
            depth = [0] * (len(pieces) + 1)
            for span in self._surroundings():
                depth[span.start] += 1
                depth[span.end] -= 1
            pieces = ["" if hidden else piece for piece, hidden in zip(pieces, accumulate(depth))]
        found, start, counted = [], 0, 0
        for end, tags, article in self._ends:
            text = " ".join("".join(pieces[start:end]).split())
            if text:
                found.append((text, tags - counted, article))
                counted = tags
            start = end
        return found


def _content_by_ratio(blocks: list[tuple[str, int, bool]]) -> list[str]:
    """Blocks whose smoothed text-to-tag ratio reaches the threshold."""
    ratio = np.array([len(text) / max(1, tags) for text, tags, _ in blocks])
    reach = int(3 * SMOOTHING)
    weights = np.exp(-np.arange(-reach, reach + 1) ** 2 / (2 * SMOOTHING ** 2))
    around = np.convolve(ratio, weights, "same") if len(ratio) >= len(weights) else np.convolve(ratio, weights)[reach:reach + len(ratio)]
    smooth = around / (np.convolve(np.ones(len(ratio)), weights)[reach:reach + len(ratio)])
    # Short pages have no outliers to tell apart; half of the mean keeps headings next to text.
    return [text for (text, _, _), s in zip(blocks, smooth) if s >= min(smooth.std(), smooth.mean() / 2)]


def extract_main_text(html: str) -> str:
    """Blocks of the main text in page order, one per line, with single spaces."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    blocks = parser.blocks()
    marked = [text for text, _, article in blocks if article]
    if marked:
        return "\n".join(marked)
    return "\n".join(_content_by_ratio(blocks)) if blocks else ""


def page_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages``. A null or empty html, and a
    page without main text, give an empty text. Repeated rows are kept; other
    columns are ignored."""
    def run(batches):
        for part in slices(batches, 64):
            texts = [extract_main_text(html.decode()) for html in utf8(part.column(2))]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])
    source = pages.select("page_id", "url", "html")
    return source.mapInArrow(run, f"page_id {source.schema[0].dataType.simpleString()}, url string, text string")
