"""Main text of web pages by deducing each host's template.

Every page is a list of positions (paths of block elements) and the texts in them.
Elements and texts that occur on the same pages of a host share an occurrence vector
and form one equivalence class, across all positions. A class nests in the pages through
its elements: a text inside an element of its own class is part of the template, be it
on all pages or in a block that only some have. All other texts are slots and stay.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.columns import column, with_computed
from cohortlens.session import checkpoint_root, new_output_dir

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements that start a block of text of their own.
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)

#: Elements whose content is never text to read. Without an end tag, only some run to the end of the page.
RAW = frozenset("iframe math noscript object option script select style svg template textarea title".split())
ENDLESS = frozenset("script style textarea title".split())
EMPTY = frozenset("hr".split())

#: Where elements end that need no end tag: an option at the next one or at any block, drawings and formulas at a block.
_BLOCK = "|".join(sorted(BLOCKS))
IMPLIED_END = {
    "option": re.compile(rf"</option\b[^>]*>|(?=</?(?:option|optgroup|select|datalist|{_BLOCK})\b)", re.I),
    "svg": re.compile(rf"</svg\b[^>]*>|(?=</?(?:{_BLOCK})\b)", re.I),
    "math": re.compile(rf"</math\b[^>]*>|(?=</?(?:{_BLOCK})\b)", re.I),
}

#: Elements that surround an article, and words in class, id or role that suggest it.
ASIDE = frozenset("aside button dialog footer menu nav".split())

#: Elements in which a header belongs to the article; elsewhere it is the page's.
ARTICLE = frozenset("article main".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu "
    "nav navbar navigation newsletter notice pagination popup promo promotion related reply respond share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget widgets".split()
)

#: Elements that such words never speak against.
TRUSTED = frozenset("html body main article".split())

#: What occurs on fewer different pages, or on a smaller share of a host's, never counts as template.
LEAST_SUPPORT = 0.1
LEAST_PAGES = 3

#: Elements nest this deep at most, as in browsers; deeper ones count as their parent.
MOST_DEPTH = 512

#: An element that marks the article itself; those with a suggestive word (such as comments) end in "+".
MARKED_ARTICLE = re.compile(r"/(?:article|main)(?:\.[^/+]*)?(?=/|$)")
ANY_ARTICLE = re.compile(r"/(?:article|main)(?=[./+]|$)")


def page_blocks(html: str) -> list[tuple[str, str]]:
    """(path, text) of each block of a page in order, without elements that surround an article.

    Character references are decoded and white space within a block becomes one space.
    A step of a path is a tag with its first names, then ``!word`` for each suggestive word.
    """
    found: list[tuple[str, str]] = []
    stack: list[tuple[str, str, bool]] = []  # tag, path, whether it surrounds the article
    pieces: list[str] = []
    unclosed: set[str] = set()

    def flush() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text and not (stack and stack[-1][2]):
            found.append((stack[-1][1] if stack else "", text))

    at, size = 0, len(html)
    while at < size:
        token = TOKEN.search(html, at)
        if token is None:
            pieces.append(html[at:])
            break
        pieces.append(html[at : token.start()])
        at = token.end()
        closing, tag = token[1], (token[2] or "").lower()
        if tag in RAW and not closing:
            if tag in ("svg", "math") and token[3].endswith("/") or tag in unclosed:
                continue
            end = (IMPLIED_END.get(tag) or re.compile(f"</{tag}\\b[^>]*>", re.I)).search(html, at)
            if end:
                at = end.end()
            elif tag in ENDLESS:
                at = size
            else:
                unclosed.add(tag)
        elif tag == "br":
            pieces.append(" ")
        elif tag in BLOCKS or tag == "button":
            flush()
            if closing:
                if any(entry[0] == tag for entry in stack):
                    while stack.pop()[0] != tag:
                        pass
                continue
            while stack and (stack[-1][0] == "p" or stack[-1][0] == tag and tag in ("li", "td", "th", "tr", "dt", "dd")):
                stack.pop()
            if tag in EMPTY:
                continue
            names = [name for values in NAMES.findall(token[3]) for name in re.findall("[a-z]+", "".join(values).lower())]
            words = sorted(ASIDE_NAMES.intersection(names)) + ["form"] * (tag == "form")
            _, path, aside = stack[-1] if stack else ("", "", False)
            if len(stack) < MOST_DEPTH:
                path += f"/{tag}" + "".join(f".{name}" for name in names[:3])
                path += "+" * bool(words) if tag in TRUSTED else "".join(f"!{word}" for word in words)
            of_page = tag == "header" and not any(entry[0] in ARTICLE for entry in stack)
            stack.append((tag, path, aside or of_page or tag in ASIDE))
    flush()
    return found


def _id(*parts: str) -> int:
    """The number of an element (its path) or of a text at its position."""
    return xxhash.xxh64_intdigest("\n".join(parts)) >> 1


def elements(path: str) -> list[str]:
    """The paths of the whole page, of all elements around a position, and of itself."""
    return [path[: match.start()] for match in re.finditer("/|$", path)]


def article_text(html: str, template: set[int] | None) -> str:
    """The blocks of the article, one per line.

    ``template`` numbers the host's fixed texts, and the elements with a suggestive word
    that belong to its template; it is None where a host has too few pages to show one, so
    that the word alone decides. Such a word means nothing on a page that has most of its
    text in elements with it. Where a page marks an article, blocks outside it are left out,
    unless more of the text lies outside in elements that no word speaks against.
    """
    blocks = page_blocks(html)
    held, judged = Counter(), {}
    for path, text in blocks:
        held.update(dict.fromkeys(re.findall("!([a-z]+)", path), len(text)))
    most = sum(len(text) for _, text in blocks) / 2

    def surrounds(path: str) -> bool:
        if path not in judged:
            steps = [(element, element.rpartition("/")[2].split("!")[1:]) for element in elements(path)]
            # A form is known by its tag and needs no other sign.
            judged[path] = any(held[word] < most and (word == "form" or template is None or _id(element) in template) for element, words in steps for word in words)
        return judged[path]

    blocks = [(path, text) for path, text in blocks if not (template and _id(path, text) in template) and not surrounds(path)]
    marked = [block for block in blocks if ANY_ARTICLE.search(block[0])]
    rival = sum(len(text) for path, text in blocks if not ANY_ARTICLE.search(path) and "!" not in path)
    if any(MARKED_ARTICLE.search(path) for path, _ in marked) and sum(len(text) for _, text in marked) >= rival:
        blocks = marked
    return "\n".join(text for _, text in blocks)


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, template) for each host of ``pages(host, html)`` with enough different pages to show one, be it empty.

    Copies of a page count once. A class that makes up most of the text of its pages
    shows near copies of one article and not a template.
    """

    def occurrences(html: pa.Array):
        digests, sizes, tokens = [], [], []
        for value in html.to_pylist():
            blocks = page_blocks(value or "")
            chars = Counter()
            for block in blocks:
                chars[block] += len(block[1])
            around = {element for path, _ in chars for element in elements(path)}
            own = [{"path": path, "id": _id(path), "chars": None} for path in around]
            own += [{"path": path, "id": _id(path, text), "chars": n} for (path, text), n in chars.items()]
            digests.append(_id(*(part for block in blocks for part in block)))
            sizes.append(sum(chars.values()))
            tokens.append(own)
        kind = pa.list_(pa.struct([("path", pa.string()), ("id", pa.int64()), ("chars", pa.int64())]))
        return [pa.array(digests, pa.int64()), pa.array(sizes, pa.int64()), pa.array(tokens, kind)]

    made = "digest bigint, page_chars bigint, tokens array<struct<path:string,id:bigint,chars:bigint>>"
    checkpoint_root(pages.sparkSession)
    different = with_computed(pages, ["html"], made, occurrences, keep=["host"]).where("page_chars > 0").dropDuplicates(["host", "digest"])
    # One number stands for a token's occurrence vector over all pages of the host.
    vectors = (
        different.select("host", "digest", "page_chars", F.explode("tokens").alias("token"))
        .groupBy("host", "token.path", "token.id")
        .agg(F.bit_xor(F.xxhash64("digest")).alias("vector"), F.count("*").alias("pages"), F.sum("token.chars").alias("chars"), F.sum("page_chars").alias("all_chars"))
        .where(F.col("pages") >= LEAST_PAGES)
    )
    # All tokens of a class lie on each of its pages, so a class is no larger than a page.
    token, is_text = F.struct("path", "id"), F.col("chars").isNotNull()
    members = [F.collect_list(F.when(is_text, token)).alias("texts"), F.collect_list(F.when(~is_text, token)).alias("elements")]
    classes = vectors.groupBy("host", "vector", "pages", "all_chars").agg(*members, F.coalesce(F.sum("chars"), F.lit(0)).alias("chars")).checkpoint()
    inside = lambda text: F.exists("elements", lambda element: F.startswith(F.concat(text["path"], F.lit("/")), F.concat(element["path"], F.lit("/"))))
    on_all_pages = F.exists("elements", lambda element: element["path"] == "")
    suggestive = F.filter("elements", lambda element: element["path"].rlike("![^/]*$"))
    hosts = classes.groupBy("host").agg(F.max("pages").alias("host_pages"))
    found = (
        classes.where(F.col("chars") * 2 <= F.col("all_chars"))
        .withColumn("fixed", F.filter("texts", inside))
        .withColumn("found", F.when(on_all_pages | (F.size("fixed") > 0), F.concat("fixed", suggestive)))
        .where(F.size("found") > 0)
        .join(hosts, "host")
        .where(F.col("pages") >= F.col("host_pages") * LEAST_SUPPORT)
        .groupBy("host")
        .agg(F.flatten(F.collect_list(F.col("found.id"))).alias("template"))
    )
    return hosts.join(found, "host", "left").select("host", F.coalesce("template", F.array().cast("array<bigint>")).alias("template"))


def extract_articles(df: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(page_id, url, text) of every row of ``df``: the article without markup and surroundings.

    Pages whose url is null or names no host form one group. Null or empty html gives
    an empty text. Repeated rows stay.
    """
    spark = df.sparkSession
    host = F.lower(F.regexp_extract(F.coalesce(column(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    pages = df.select(column(page_id).alias("page_id"), column(url).alias("url"), column(html).alias("html"), host.alias("host"))
    path = new_output_dir(spark, "page-templates")
    host_templates(pages).write.parquet(path)
    templates = spark.read.parquet(path)

    def text(html: pa.Array, templates: pa.Array):
        rows = zip(html.to_pylist(), templates.to_pylist())
        return [pa.array([article_text(value or "", None if template is None else set(template)) for value, template in rows], pa.string())]

    return with_computed(pages.join(templates, "host", "left"), ["html", "template"], "text string", text, keep=["page_id", "url"])
