"""Main text of web pages by consensus on where a site keeps it.

Pages of one host share a template, so a host's pages together show where its
articles stand even if a single page has more menu than text. Every page scores
its containers; the scores are added up in Spark per host and generalised path
(tags and class names without numbers). The winning path is widened to hold the
host's other places with much text, and the pages' text is taken from there.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wheelstats.llm.batches import slices, texts
from wheelstats.session import new_run_dir, stored

PART = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>"
    r"|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
CLASS = re.compile(r"\bclass\s*=\s*[\"']?\s*([^\s\"'>]+)", re.IGNORECASE)
#: Elements that end a block of text; those in the first line also hold blocks.
HOLDERS = set("html head body div section article main nav header footer aside form table ul ol dl figure details".split())
BLOCKS = HOLDERS | set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th thead tbody blockquote pre hr address figcaption caption fieldset summary title option".split())
#: Elements that never hold main text, and class names that say the same of any element.
ASIDE = set("head title nav footer aside form button select menu dialog".split())
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alerts?|nav|navbar|navigation"
    r"|menus?|breadcrumbs?|sidebar|footer|masthead|comments?|replies|respond|disqus|share|sharing|social|newsletter"
    r"|subscribe|signup|popup|modal|related|recommended|widgets?|toolbar|pagination|pager|login|search)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Of these names, those of places for reader comments (not "comments-open" or "has-comments"), and names of one comment.
COMMENT_LISTS = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bno[_-])(?<!\bwith[_-])(?:comments?|replies|respond|disqus)"
    r"(?:$|\s|[_-](?!(?:open|closed|on|off|enabled|disabled)\b))",
    re.IGNORECASE,
)
COMMENT = re.compile(r"(?:^|\s)(?:div-)?(?:comment|reply)(?:[_-](?:body|item|\d+))?(?:$|\s)", re.IGNORECASE)
#: Headers belong to the page unless they stand inside the article.
HEADERS, ARTICLES = {"header"}, ("article", "main")
VOID = {"hr"}
#: Share of the text outside links from which an article's container widens to hold it.
RICH = 0.1


def blocks(page: str) -> Iterator[tuple[str, str, int]]:
    """The path, text and number of linked characters of each block outside menus, notices and the like.

    An element whose name says that it is set aside stays if an article or main element stands in it.
    Comments may be marked up as articles too; these count only if the page has no others.
    """
    articles: list[tuple[int, ...]] = []
    comments: set[int] = set()
    found = list(all_blocks(page, articles, comments))
    holders = set().union(*([named for named in articles if comments.isdisjoint(named)] or articles))
    return ((path, text, linked) for path, text, linked, named in found if holders.issuperset(named))


def all_blocks(
    page: str, articles: list[tuple[int, ...]], comments: set[int]
) -> Iterator[tuple[str, str, int, tuple[int, ...]]]:
    """Blocks with the places of the elements around them that have a name of ``ASIDE_NAMES``.

    ``articles`` receives these places for each article or main element, and
    ``comments`` those of them that hold reader comments.
    """
    stack: list[tuple[str, str, bool, tuple[int, ...]]] = [("", "", False, ())]  # tag, path, set aside, named
    text: list[str] = []
    linked, in_link, at = 0, False, 0

    def block() -> tuple[str, str, int, tuple[int, ...]] | None:
        joined = " ".join(html.unescape("".join(text)).split()) if text else ""
        return (stack[-1][1], joined, linked, stack[-1][3]) if joined else None

    for part in PART.finditer(page):
        _, path, aside, named = stack[-1]
        if part.start() > at and not aside:
            piece = page[at : part.start()]
            text.append(piece)
            linked += len(piece) * in_link
        at = part.end()
        tag = part["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag not in BLOCKS:
            if tag == "a":
                in_link = not part["end"]
            elif tag == "br":
                text.append(" ")
            continue
        if found := block():
            yield found
        text.clear()
        linked = 0
        if part["end"]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
            continue
        # a new block ends an open paragraph, and an item or cell the one before it
        while stack[-1][0] == "p" or stack[-1][0] == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
            stack.pop()
        if tag == "body":
            del stack[1 + (len(stack) > 1 and stack[1][0] == "html") :]
        _, path, aside, named = stack[-1]
        names = " ".join(a or b or c for a, b, c in NAMES.findall(part["more"])) if part["more"] else ""
        inside = any(f"/{name}" in path for name in ARTICLES)
        aside = aside or tag in ASIDE or tag in HEADERS and not inside
        if tag in ARTICLES:
            if names and COMMENT.search(names):
                named = (*named, part.start())
                comments.add(part.start())
            articles.append(named)
        elif names and tag not in ("html", "body") and ASIDE_NAMES.search(names):
            named = (*named, part.start())
            if COMMENT_LISTS.search(names):
                comments.add(part.start())
        if tag in HOLDERS and tag != "html":
            name = CLASS.search(part["more"])
            name = re.sub(r"\d+", "", name[1]) if name else ""
            path = f"{path}/{tag}" + (f".{name}" if name else "")
        if tag not in VOID:
            stack.append((tag, path, aside, named))
    if not stack[-1][2]:
        text.append(page[at:])
    if found := block():
        yield found


def containers(page: str) -> dict[str, tuple[float, float]]:
    """Each container path's score, and its own share of the page's text outside links, 0 if most of it is linked.

    The score is a share of that text too; the holders of a container get half, a third, ...
    """
    points: Counter[str] = Counter()
    plain: Counter[str] = Counter()
    links: Counter[str] = Counter()
    for path, text, linked in blocks(page):
        own = max(0, len(text) - linked)
        plain[path] += own
        links[path] += linked
        steps = path.split("/")[1:]
        for above in range(min(3, len(steps))):
            points["/" + "/".join(steps[: len(steps) - above])] += own / (above + 1)
    most, every = max(points.values(), default=0), plain.total()
    return {
        path: (value / most, plain[path] / every if plain[path] > links[path] else 0.0)
        for path, value in points.items()
        if value
    }


def holders_of(path: str) -> list[str]:
    """The paths of all elements around a path and itself, from the outermost."""
    steps = path.split("/")
    return ["/".join(steps[: k + 1]) for k in range(len(steps))]


def best_place(scores: dict[str, tuple[float, float]]) -> str:
    """The best container of a single page, widened as ``extract`` does for a host."""
    best = max(sorted(scores), key=lambda path: scores[path][0])
    if any(step.split(".")[0] in ARTICLES for step in best.split("/")):
        return whole_article(best)
    around, gain = holders_of(best), Counter()
    for path, (_, text) in scores.items():
        gain[max(own for own in around if f"{path}/".startswith(f"{own}/"))] += text
    return next((own for own in around if gain[own] >= RICH), best)


def whole_article(path: str) -> str:
    """The outermost article or main element around a path, if there is one."""
    steps = path.split("/")
    for k, step in enumerate(steps):
        if step.split(".")[0] in ARTICLES:
            return "/".join(steps[: k + 1])
    return path


def main_text(page: str, path: str | None) -> str:
    """The page's blocks below ``path``, or below its own best container if it has no such path."""
    found = [(own, text) for own, text, _ in blocks(page)]

    def below(path: str) -> list[str]:
        return [text for own, text in found if own == path or own.startswith(f"{path}/")]

    if path is None or not (kept := below(path)):
        scores = containers(page)
        kept = below(best_place(scores)) if scores else [text for _, text in found]
    return "\n\n".join(kept)


def extract(pages: DataFrame, url: str = "url", page: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with their main text in column ``text``: blocks in page order with an empty line between.

    Character references are decoded and white space inside a block is one
    space. A page that is null, empty or all menu has the empty text. Pages
    without a URL share one host.
    """

    @F.arrow_udf("array<struct<path:string,score:double,text:double>>")
    def scored(page: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("path", pa.string()), ("score", pa.float64()), ("text", pa.float64())]))
        rows = [containers(one) for part in slices(page) for one in texts(part)]
        return pa.array([[{"path": p, "score": s, "text": t} for p, (s, t) in row.items()] for row in rows], kind)

    @F.arrow_udf("string")
    def extracted(page: pa.Array, path: pa.Array) -> pa.Array:
        paths = iter(path.to_pylist())
        return pa.array([main_text(one, next(paths)) for part in slices(page) for one in texts(part)], pa.string())

    spark, columns = pages.sparkSession, [name for name in pages.columns if name != text]
    host = F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z]*:?//([^/?#:]*)", 1), F.lit(""))
    votes = pages.select(host.alias("host"), F.explode(scored(page)).alias("vote")).groupBy("host", "vote.path")
    votes = stored(
        votes.agg(F.sum("vote.score").alias("score"), F.sum("vote.text").alias("text"), F.count("*").alias("pages"))
    )
    best = votes.groupBy("host").agg(F.max_by(F.struct("path", "pages"), F.struct("score", "path")).alias("best"))
    # Each place counts for the nearest holder of the best one that holds it too; places that few pages have don't count.
    steps = F.split("best.path", "/")
    around = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda k: F.array_join(F.slice(steps, 1, k), "/"))
    inside = F.filter(around, lambda own: F.startswith(F.concat("path", F.lit("/")), F.concat(own, F.lit("/"))))
    gain = votes.join(best, "host").filter("4 * pages >= best.pages").withColumn("holder", F.array_max(inside))
    gain = gain.groupBy("host", "best", "holder").agg(F.sum("text").alias("text"))
    gain = gain.filter((F.col("holder") == F.col("best.path")) | (F.col("text") >= RICH * F.col("best.pages")))
    # Written out, the winners' size is known: Spark sends them to the pages if small and else joins by host.
    table = new_run_dir(spark, "page_paths")
    gain.groupBy("host", "best.path").agg(F.min("holder").alias("holder")).write.parquet(table)
    winners = spark.read.schema("host string, path string, holder string").parquet(table)
    article = F.regexp_extract("path", r"^(.*?/(?:article|main)(?:\.[^/]*)?)(?:/|$)", 1)
    winners = winners.select("host", F.when(article != "", article).otherwise(F.col("holder")).alias("path"))
    # The pages' columns travel as one, so that none of their names clashes.
    row = F.col("row")
    joined = pages.select(F.struct(*pages.columns).alias("row"), host.alias("host")).join(winners, "host", "left")
    return joined.select(*(row[name].alias(name) for name in columns), extracted(row[page], "path").alias(text))
