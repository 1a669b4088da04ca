"""A hash tree over a dataset, and the proof that a document belongs to it.

Every document is a leaf, its digest taken over all its fields.  The leaves of one language, in order
of their ids, are hashed eight at a time until one digest is left, and the languages' digests likewise
up to the root.  Whoever holds the root can check any document with the few digests beside its path.

The levels are stored as rows that name their parent.  A recursive query climbs along them from the
leaves to the root, adding the digests beside the path and folding the document as it was received.
Up to eight leaves with a common parent climb as one row, since everything above is common to them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.written import written

WIDTH = 8
_HEX = 64
#: The level of the languages' digests; the levels of each language's own tree lie below it.
_LANGUAGES = 30
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

_CLIMB = f"""
WITH RECURSIVE climb(family, parent, place, folded, beside) AS (
  SELECT family, parent, place, folded, '' FROM {{families}}
  UNION ALL
  SELECT
    family, node.parent, node.place,
    transform(folded, f -> sha2(concat(
      left(node.digests, {_HEX} * climb.place), f, substr(node.digests, {_HEX} * climb.place + {_HEX + 1})), 256)),
    concat(beside, left(node.digests, {_HEX} * climb.place), substr(node.digests, {_HEX} * climb.place + {_HEX + 1}))
  FROM climb JOIN {{nodes}} AS node ON node.id = climb.parent
)
SELECT family, folded, beside FROM climb WHERE parent IS NULL
"""


def document_digest(text: str = "text") -> Column:
    """Digest of a document's fields, with the column ``text`` for its text.

    Each field is written after its length in bytes, and a null one as ``-``, so different documents never read alike.
    """
    values = [F.col(name).cast("string") for name in ("doc_id", "source", "lang", "n_chars", text)]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``number``, counting from 0 in the given order; each task orders one range of them."""
    ranges = written(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    before = F.sum("rows").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.groupBy("range").agg(F.count("*").alias("rows")).select("range", F.coalesce(before, F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("range").orderBy(*order)) - 1
    placed = ranges.withColumn("within", within).join(F.broadcast(starts), "range")  # one row for each task
    return placed.withColumn("number", F.col("start") + F.col("within")).drop("range", "start", "within")


def _node_id(level: int, place: Column) -> Column:
    """A number for the node at ``place`` of a level; trees are named by their first leaf's number, which keeps them apart."""
    return F.lit(level << 48) + F.col("tree") + place


def _node_rows(nodes: DataFrame, level: int, *more) -> DataFrame:
    """``nodes`` (``tree``, ``size``, ``place`` and ``more``) with ``id``, ``parent`` (null at a tree's top) and ``place`` below it."""
    parent = F.when(F.col("size") > 1, _node_id(level + 1, F.floor(F.col("place") / WIDTH)))
    place = (F.col("place") % WIDTH).cast("int").alias("place")
    return nodes.select("tree", _node_id(level, F.col("place")).alias("id"), parent.alias("parent"), place, *more)


def _around(place: Column, digest: Column) -> Column:
    """The joined ``digests`` with ``digest`` for the one at ``place``."""
    joined = F.col("digests")
    return F.concat(F.left(joined, place * _HEX), digest, F.substr(joined, place * _HEX + _HEX + 1))


def _hashed(nodes: DataFrame, *more: str) -> DataFrame:
    """The level above ``nodes`` (``tree``, ``size``, ``place``, ``digest``): one row for every eight, its ``children``.

    ``size`` counts a tree's nodes on one level and ``below`` those on the level below.  A tree of one leaf keeps its digest.
    """
    children = F.array_sort(F.collect_list(F.struct("place", "digest", *more)))
    rows = nodes.groupBy("tree", F.col("size").alias("below"), F.floor(F.col("place") / WIDTH).alias("place")).agg(children.alias("children"))
    rows = rows.withColumn("size", F.ceil(F.col("below") / WIDTH)).withColumn("digests", F.array_join("children.digest", ""))
    return rows.withColumn("digest", F.when(F.col("below") == 1, F.col("digests")).otherwise(F.sha2("digests", 256)))


def _levels(nodes: DataFrame, level: int, most: int) -> tuple[DataFrame, list[DataFrame]]:
    """``tree`` and ``digest`` of every tree's top, and the node rows of all levels above ``nodes``.

    ``most`` is the greatest ``size``.
    """
    tops, built = [nodes.where("size = 1").select("tree", "digest")], []
    while most > 1:
        most, level = -(-most // WIDTH), level + 1
        nodes = written(_hashed(nodes.where("size > 1")).drop("children"), "level")
        tops.append(nodes.where("size = 1").select("tree", "digest"))
        built.append(_node_rows(nodes, level, "digests"))
    return reduce(DataFrame.union, tops), built


def _climbed(families: DataFrame, nodes: DataFrame) -> DataFrame:
    """``family``, its leaves' ``folded`` digests at the root and the digests ``beside`` its path."""
    spark = families.sparkSession
    before = spark.conf.get(_ROW_LIMIT)
    spark.conf.set(_ROW_LIMIT, -1)  # a recursive query otherwise ends at a million rows
    try:
        return written(spark.sql(_CLIMB, families=families, nodes=nodes), "climb")
    finally:
        spark.conf.set(_ROW_LIMIT, before)


def checked_documents(docs: DataFrame, received: str = "text") -> DataFrame:
    """Build the tree over ``docs`` and check every document, with the text in column ``received``, against its root.

    Returns per document ``doc_id``, its ``leaf``, its language's ``subroot``, the ``root``, ``proof_sha256`` (digest of
    the digests beside its path, from the leaf up and from left to right), ``folded_root``, to which the
    document as received leads with them, and ``verified``, whether that is the root.

    Null fields are told apart from empty ones, and a null language has a tree of its own, before all others.
    Repeated rows are leaves of their own; rows with equal ids are ordered by their digests.  An empty table
    gives no rows, and columns other than those of a document are left out.
    """
    leaf = document_digest()
    given = F.when(F.col(received).eqNullSafe(F.col("text")), leaf).otherwise(document_digest(received))
    leaves = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", leaf.alias("digest"), given.alias("given"))
    ordered = numbered(written(leaves.withColumn("row", F.monotonically_increasing_id()), "leaves"), "lang", "doc_id", "digest", "row")
    trees = written(ordered.groupBy(F.col("lang").alias("name")).agg(F.min("number").alias("tree"), F.count("*").alias("size")), "trees")
    most, languages = trees.agg(F.coalesce(F.max("size"), F.lit(0)), F.count("*")).first()

    placed = ordered.join(trees, F.col("lang").eqNullSafe(F.col("name"))).withColumn("place", F.col("number") - F.col("tree"))
    families = written(_hashed(placed, "doc_id", "given"), "families")
    subroots, built = _levels(families.select("tree", "size", "place", "digest"), 1, -(-most // WIDTH))
    ranked = numbered(subroots, "tree").select(F.lit(0).cast("long").alias("tree"), F.lit(languages).alias("size"), F.col("number").alias("place"), "digest", F.col("tree").alias("name"))
    top = written(ranked, "subroots")
    roots, upper = _levels(top.drop("name"), _LANGUAGES, languages)
    root = F.lit(next((r.digest for r in roots.collect()), None)).cast("string")  # one row at most
    links = _node_rows(top, _LANGUAGES, "name", "digest").select(
        F.col("name").alias("tree"), F.col("parent").alias("up"), F.col("place").alias("up_place"), F.col("digest").alias("subroot")
    )

    def linked(rows: DataFrame) -> DataFrame:
        """Language trees' rows, their tops hung below the tree over the languages."""
        place = F.when(F.col("parent").isNull(), F.col("up_place")).otherwise(F.col("place"))
        return rows.join(links, "tree").withColumn("place", place).withColumn("parent", F.coalesce("parent", "up"))

    folded = F.transform("children", lambda leaf, at: F.when(F.col("below") == 1, leaf.given).otherwise(F.sha2(_around(at, leaf.given), 256)))
    start = linked(_node_rows(families, 1, "children", "digests", folded.alias("folded"))).withColumnRenamed("id", "family")
    empty = docs.sparkSession.createDataFrame([], "id long, parent long, place int, digests string")
    nodes = written(reduce(DataFrame.union, [rows.select(empty.columns) for rows in [*map(linked, built), *upper]], empty), "nodes")
    climbed = _climbed(start.select("family", "parent", "place", "folded"), nodes)

    rows = start.select("family", "children", "digests", "subroot").join(climbed, "family").select("*", F.posexplode("children").alias("at", "leaf"))
    return rows.select(
        "leaf.doc_id", F.col("leaf.digest").alias("leaf"), "subroot", root.alias("root"),
        F.sha2(F.concat(_around(F.col("at"), F.lit("")), "beside"), 256).alias("proof_sha256"), F.get("folded", F.col("at")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
