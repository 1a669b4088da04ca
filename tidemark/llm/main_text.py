"""The main text of web pages, by two passes over their blocks.

Markup is cut into blocks at block-level tags.  Blocks inside menus, page headers, footers,
sidebars, notices, adverts, forms and reader comments go at once, as told by tag, role and class.
A mark that covers most of the page's text, such as a form around the whole page, tells nothing and is ignored.
The first pass decides the clear cases among the rest: mostly links is boilerplate; a run of text
with enough stop words is content.  The second pass gives every undecided block, mostly short
ones, the label of its nearest decided neighbour.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import load

#: Frequent function words of English, French, German, Spanish, Italian, Portuguese, Dutch, Polish and Russian.
STOP_WORDS = frozenset(
    """
    a an and are as at be by for from have in is it not of on or that the this to was were will with you
    au aux avec ce dans de des du elle en est et il je la le les ne nous on ou par pas plus pour que qui se sont sur un une vous
    als auch auf aus bei das dem den der des die ein eine er es für ich im ist mit nicht sich sie sind und von wie wir zu zum
    al como con del el ella ellos es esta ha las lo los más me mi muy no para pero por se si sin su sus también una y
    alla anche che con da dal dalla degli dei del della delle di gli ha il lo ma nel nella non per più sono è
    ao aos as com da das do dos em foi mais mas na nas não no nos o os ou pela pelo são seu sua um uma é
    aan bij dat de deze die door een en er het hij ik maar met naar niet ook om op te uit van voor was wat ze zijn
    ale dla do i jak jest już lub na nie od oraz po przez się są tak to tym w z za że
    а бы был была было в во все для до его ее за и из или их к как когда которые на не но о об он она они от по при с так то у что это я
    """.split()
)
STOP_DENSITY = 0.2
LEAST_CHARS = 60
LINK_DENSITY = 0.4

BLOCK_TAGS = frozenset(
    """
    address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form
    frameset h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary
    table tbody td tfoot th thead tr ul
    """.split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
DROPPED_TAGS = frozenset("aside button dialog footer form head iframe menu nav noscript object search select svg template".split())
DROPPED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Parts of class and id names that mark something other than the article.
DROPPED_NAMES = frozenset(
    """
    ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus
    footer gdpr login menu menus modal nav navbar navigation newsletter notice notices pagination popup promo promoted promotion
    related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget
    """.split()
)
PAGE_HEADER_NAMES = frozenset("header masthead topbar".split())
#: Marks of elements that are no part of the article even if they hold most of the text.
NEVER_ARTICLE = frozenset(
    """
    aside button comment comments consent contentinfo cookie cookies disqus footer gdpr head iframe nav noscript object related replies
    reply respond select svg template
    """.split()
)
_NO_MARKS: frozenset[str] = frozenset()

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|textarea|title|xmp)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |</?[a-z!?/][^>]*+(?:>|\Z)""",
    re.I | re.S | re.X,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LETTERS = re.compile(r"[^\W\d_]+")


class _Block:
    __slots__ = ("parts", "inside")

    def __init__(self, inside: bool):
        self.parts: list[tuple[str, bool, frozenset[str]]] = []  # text, linked, marks
        self.inside = inside


def _marks(tag: str, rest: str, inside: bool) -> frozenset[str]:
    """What tells that an element is no part of the article; a header within the article is."""
    marks = {tag} if tag in DROPPED_TAGS or tag == "header" and not inside else set()
    for kind, *values in _ATTRIBUTE.findall(rest) if "=" in rest else ():
        value = "".join(values)
        if kind.lower() == "role":
            marks |= {value.lower()} & DROPPED_ROLES
        elif tag not in ("html", "body", "article", "main") or "comment" in value.lower():
            names = {p.lower() for p in _NAME_PARTS.findall(value)}
            marks |= names & DROPPED_NAMES | (_NO_MARKS if inside else names & PAGE_HEADER_NAMES)
    return frozenset(marks) if marks else _NO_MARKS


def _telling(parts: list[tuple[str, bool, frozenset[str]]]) -> frozenset[str]:
    """The marks in ``parts`` without those that cover most of the text that is not linked."""
    held: Counter[frozenset[str]] = Counter()
    for text, linked, marks in parts:
        held[marks] += 0 if linked else len("".join(text.split()))
    total = sum(held.values())
    return frozenset(m for m in frozenset().union(*held) if 2 * sum(n for marks, n in held.items() if m in marks) <= total)


def blocks(page: str) -> list[tuple[str, float, bool]]:
    """Text, share of linked characters, and whether inside the article element, of every block left."""
    found, block = [], _Block(False)
    open_tags: list[tuple[str, frozenset[str], bool]] = []  # tag, marks, inside the article; they hold for all within
    marks, inside = _NO_MARKS, False
    links = at = 0

    def text_until(end: int) -> None:
        if end > at and not marks & NEVER_ARTICLE:
            block.parts.append((html.unescape(page[at:end]), bool(links), marks))

    for mark in _MARKUP.finditer(page):
        text_until(mark.start())
        at = mark.end()
        tag = (mark["tag"] or "").lower()
        if tag == "br":
            block.parts.append((" ", False, _NO_MARKS))
        if not tag or tag in VOID_TAGS and tag != "hr":
            continue
        if tag in BLOCK_TAGS and block.parts:
            found.append(block)
            block = _Block(inside)
        if tag == "a":
            links = 0 if mark["close"] else 1
        elif mark["close"]:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if depth is not None:
                del open_tags[depth:]
        elif tag != "hr":
            if tag in BLOCK_TAGS:
                while open_tags and (open_tags[-1][0] == "p" or open_tags[-1][0] not in BLOCK_TAGS | DROPPED_TAGS or open_tags[-1][0] == tag == "li"):
                    open_tags.pop()
                _, marks, inside = open_tags[-1] if open_tags else ("", _NO_MARKS, False)
            new = marks | _marks(tag, mark["rest"], inside)
            if tag in BLOCK_TAGS or new != marks:
                open_tags.append((tag, new, inside or tag in ("article", "main")))
        _, marks, inside = open_tags[-1] if open_tags else ("", _NO_MARKS, False)
        block.inside = inside
    text_until(len(page))
    found.append(block)
    telling = _telling([part for b in found for part in b.parts])
    size = lambda text: len("".join(text.split()))
    left = []
    for block in found:
        parts = [(text, linked) for text, linked, marks in block.parts if not marks & telling]
        whole = "".join(text for text, _ in parts)
        if text := " ".join(whole.split()):
            left.append((text, size("".join(t for t, linked in parts if linked)) / size(whole), block.inside))
    return left


def first_pass(text: str, link_density: float) -> bool | None:
    """True for content, False for boilerplate, None for undecided."""
    if link_density > LINK_DENSITY:
        return False
    words = _LETTERS.findall(text.lower())
    if len(text) >= LEAST_CHARS and sum(w in STOP_WORDS for w in words) >= STOP_DENSITY * len(words):
        return True
    return None


def second_pass(labels: list[bool | None]) -> list[bool]:
    """Give undecided blocks the label of the nearest decided one; ties count as content.

    Where nothing was decided as content, as in languages without stop words here, all undecided blocks are.
    """
    if True not in labels:
        return [label is None for label in labels]
    before: list[tuple[int, bool]] = []
    near = (len(labels), True)
    for label in labels:
        near = (near[0] + 1, near[1]) if label is None else (0, label)
        before.append(near)
    out, near = [], (len(labels), True)
    for label, (far, left) in zip(reversed(labels), reversed(before)):
        near = (near[0] + 1, near[1]) if label is None else (0, label)
        out.append(left if far < near[0] else near[1] if near[0] < far else left or near[1])
    return out[::-1]


def main_text(page: str) -> str:
    """The article's blocks in page order, one a line; empty if there are none.

    Where the page marks its article, only blocks inside that element are considered.
    """
    candidates = blocks(page)
    if any(inside for _, _, inside in candidates):
        candidates = [b for b in candidates if b[2]]
    kept = second_pass([first_pass(text, density) for text, density, _ in candidates])
    return "\n".join(text for (text, _, _), keep in zip(candidates, kept) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row; a null page counts as empty."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            texts = pa.array([main_text(h or "") for h in batch["html"].to_pylist()], pa.string())
            yield pa.record_batch([batch["page_id"], batch["url"], texts], ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    texts = rows.mapInArrow(batches, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def run_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(load(spark, data_dir, "pages"))
