"""Main text of web pages, by comparing pages of neighbouring URLs and by their markup.

Pages of a site share their menus, notices and footers. Pages are sorted by host
and URL path, so a page stands next to those whose path is most like its own;
the text lines it has in common with such a neighbour, in the same order, belong
to the template and are deleted. If that is most of the page, it may be a copy of
the neighbour; then only what both neighbours share with it is deleted.

Articles of one site may share paragraphs too. Where pages mark their articles,
a shared line is therefore template only if the neighbours have it outside of theirs.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from functools import partial
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.markup import page_blocks
from podium.llm.words import batches
from podium.session import ensure_checkpoint_dir, scratch_path

MAX_SHARED = 0.5
MAX_SHARED_BY_BOTH = 0.99

_FIELDS = [("f", pa.int64()), ("g", pa.int64()), ("host", pa.string()), ("path", pa.string()), ("marked", pa.bool_()),
           ("lines", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("main", pa.list_(pa.bool_())),
           ("template", pa.list_(pa.int32())), ("state", pa.int32())]
_ROWS = ("f long, g long, host string, path string, marked boolean, lines array<long>, sizes array<int>, main array<boolean>, "
         "template array<int>, state int")
_DONE, _BORDER, _CONTEXT = 0, 1, 2


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema(_FIELDS))


def _outline(parts: Iterator[pa.RecordBatch], marks: bool) -> Iterator[pa.RecordBatch]:
    """What the comparison needs of each page: a hash and the length of every line, and whether it is marked as main text."""
    for part in batches(parts):
        rows = part.to_pylist()
        for row in rows:
            blocks = page_blocks(row.pop("html"))
            row["marked"] = marks and any(inside for inside, _ in blocks)
            row["lines"] = [int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)
                            for _, text in blocks]
            row["sizes"] = [len(text) for _, text in blocks]
            row["main"] = [row["marked"] and inside for inside, _ in blocks]
            row["template"], row["state"] = [], _BORDER
        yield _batch(rows)


def _texts(parts: Iterator[pa.RecordBatch], marks: bool) -> Iterator[pa.RecordBatch]:
    """The text of each page without the lines of its template."""
    for part in batches(parts):
        texts = []
        for html, template in zip(part.column("html").to_pylist(), part.column("template").to_pylist()):
            blocks, drop = page_blocks(html), set(template or ())
            marked = marks and any(inside for inside, _ in blocks)
            texts.append("\n".join(text for i, (inside, text) in enumerate(blocks) if (inside or not marked) and i not in drop))
        yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                                         names=["page_id", "url", "text"])


def shared_lines(a: Sequence[Hashable], b: Sequence[Hashable]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence with ``b``.

    The k-th copy of a repeated line is only matched with the other side's k-th
    copy, so the alignment is the longest increasing run of matched positions.
    """
    def numbered(lines: Sequence[Hashable]) -> list[tuple[Hashable, int]]:
        seen: Counter = Counter()
        return [(x, seen.update((x,)) or seen[x]) for x in lines]

    where = {key: j for j, key in enumerate(numbered(b))}
    tails: list[int] = []
    last: list[int] = []
    before: dict[int, int | None] = {}
    for i, key in enumerate(numbered(a)):
        if (j := where.get(key)) is not None:
            k = bisect_left(tails, j)
            before[i] = last[k - 1] if k else None
            tails[k:k + 1], last[k:k + 1] = [j], [i]
    found, i = set(), last[-1] if last else None
    while i is not None:
        found.add(i)
        i = before[i]
    return found


def _common(a: str, b: str) -> int:
    return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _with_template(row: dict, neighbours: list[dict], most: float) -> dict:
    """Find the lines shared with the neighbour of nearest path, or with both if this page is mostly a copy of each.

    Of a marked article, only lines that both neighbours have outside of their articles are template.
    """
    near = sorted((n for n in neighbours if (n["host"], n["marked"]) == (row["host"], row["marked"])),
                  key=lambda n: -_common(row["path"], n["path"]))
    own = [i for i, main in enumerate(row["main"]) if main or not row["marked"]]
    shared = [{own[k] for k in shared_lines([row["lines"][i] for i in own], [x for x, main in zip(n["lines"], n["main"]) if not main])}
              for n in near]
    size = sum(row["sizes"][i] for i in own)
    tries = []
    if row["marked"] and len(shared) == 2:
        tries = [(shared[0] & shared[1], most)]
    elif shared and not row["marked"]:
        tries = [(s, most) for s in shared] + [(set.intersection(*shared), MAX_SHARED_BY_BOTH)]
    for drop, limit in tries:
        if drop and sum(row["sizes"][i] for i in drop) <= limit * size:
            return row | {"template": sorted(drop), "state": _DONE}
    return row | {"state": _DONE}


def _compare(parts: Iterator[pa.RecordBatch], most: float, last: bool) -> Iterator[pa.RecordBatch]:
    """Finish each page that has both neighbours here.

    Unless this is the last pass, the first and last page of a partition stay
    open, and the pages next to them go along as context.
    """
    first: list[dict] = []
    held: list[dict] = []
    n = 0
    for part in batches(parts):
        new = part.to_pylist()
        rows, n = held + new, n + len(new)
        first = (first + new)[:2]
        yield _batch([_with_template(row, [before, after], most)
                      for before, row, after in zip(rows, rows[1:], rows[2:]) if row["state"] == _BORDER])
        held = rows[-2:]
    ends = dict(enumerate(first)) | dict(zip(range(n - len(held), n), held))
    if last:
        yield _batch([_with_template(ends[i], [ends[j]] if j in ends else [], most)
                      for i, j in dict.fromkeys(((0, 1), (n - 1, n - 2)))
                      if i in ends and ends[i]["state"] == _BORDER and (i == 0 or n > 1)])
    else:
        yield _batch([row if i in (0, n - 1) else row | {"state": _CONTEXT} for i, row in ends.items()])


def extract_text(pages: DataFrame, max_shared: float = MAX_SHARED, marks: bool = True) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html; other columns are not read).

    Returns page_id, url, text (blocks in page order, joined by newlines) and
    n_chars. Scripts, styles and parts marked as menus, headers, footers,
    sidebars, notices, adverts, forms or comments are left out. Every page is
    compared with its neighbours by URL, and the lines that it shares with the
    nearest one are deleted. If they are more than ``max_shared`` of its text, as
    with two copies of one page, only lines that both neighbours share are, unless
    nearly nothing else is left. A page that marks its article is cut to it, and
    loses those lines of it that both neighbours have outside of their articles.
    Without ``marks`` all pages are taken as unmarked. A null or empty page has an
    empty text; a page without URL has no host and is compared with others like
    it. Repeated rows are kept, and compared once.
    """
    spark = pages.sparkSession
    ensure_checkpoint_dir(spark)
    address = F.regexp_replace("url", "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(address, "^[^/?#]*", 0))
    path = F.regexp_extract(address, "^[^/?#]*([^?#]*)", 1)
    row = [F.col("page_id").isNull(), "page_id", F.col("url").isNull(), "url", "html"]
    read = pages.select("page_id", "url", "html", F.xxhash64(*row).alias("f"), F.xxhash64(F.lit(1), *row).alias("g"))
    order = ["marked", "host", "path", "f", "g"]
    outlines = read.select("f", "g", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"), "html").mapInArrow(
        partial(_outline, marks=marks), _ROWS).dropDuplicates(["f", "g"]).repartitionByRange(*order).sortWithinPartitions(*order)
    compared = outlines.mapInArrow(partial(_compare, most=max_shared, last=False), _ROWS).checkpoint()
    borders = compared.where(F.col("state") != _DONE).coalesce(1).sortWithinPartitions(*order)
    found = compared.where(F.col("state") == _DONE).union(borders.mapInArrow(partial(_compare, most=max_shared, last=True), _ROWS))
    # Read back from files, whose size tells Spark whether the pages themselves have to move for the join.
    folder = scratch_path(spark, "page-templates")
    found.where(F.size("template") > 0).select("f", "g", "template").write.parquet(folder)
    templates = spark.read.schema("f long, g long, template array<int>").parquet(folder)
    texts = read.join(templates, ["f", "g"], "left").select("page_id", "url", "html", "template").mapInArrow(
        partial(_texts, marks=marks), "page_id long, url string, text string")
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
