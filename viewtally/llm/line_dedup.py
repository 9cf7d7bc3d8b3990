"""Removal of lines that occur before, exactly or but for one edited character.

All work is done by DataFrame expressions.  Equal lines are grouped by hash.  Lines within one edit are found in two
steps.  First, each line emits what is left of it without one of its four quarters, as a hash.  An edit lies within
one quarter, so two such lines agree in one of these; keys that only one line has end here.
Second, for the others the deletion neighbourhood of the quarter itself is emitted: the quarter as it is, and
without each of its characters.  Lines that are equal in such a variant are compared by edit distance.

Within a group of equal variants, every line is first compared with the earliest one, and only those that are not
within an edit of it with the others before them, so large groups of copies aren't expanded into pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.llm.tables import written

#: Shorter lines must be equal: in "Step 1" and "Step 2" one character is the content.
LEAST_CHARS = 20
QUARTERS = 4
#: A table of this many 8-byte keys may be sent to every task; a larger one is joined by a shuffle.
BROADCAST_KEYS = 1_000_000


def _without_quarters(line: str, size: str) -> list[str]:
    """SQL for a line's parts: the hash of the line without a quarter, and that quarter.

    A line also stands for lines that are one character shorter: then its quarters are those of the
    shorter line, with one character more in the quarter that is left out.
    """
    parts = []
    for extra in (0, 1):
        shorter = f"({size} - {extra})"
        for k in range(QUARTERS):
            low, high = f"{shorter} * {k} div {QUARTERS}", f"{shorter} * {k + 1} div {QUARTERS}"
            parts.append(
                f"named_struct('rest', xxhash64({shorter}, {k}, substring({line}, 1, cast({low} as int)), "
                f"substring({line}, cast({high} as int) + {extra + 1})), "
                f"'quarter', substring({line}, cast({low} as int) + 1, cast({high} - {low} as int) + {extra}))")
    return parts


def _sized(keys: DataFrame) -> DataFrame:
    """Mark a table for broadcast if it is small enough."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def _near_lines(lines: DataFrame, first: DataFrame) -> DataFrame:
    """Keys of the lines that are within one edit of an earlier line."""
    parts = (lines.where(F.col("size") >= LEAST_CHARS)
             .select("line_key", "line_check", F.explode(F.expr(f"array({', '.join(_without_quarters('line', 'size'))})"))
                     .alias("part")).select("line_key", "line_check", "part.rest", "part.quarter"))
    shared = written(parts.groupBy("rest").agg(F.min("line_key").alias("low"), F.max("line_key").alias("high"))
                     .where("low <> high").select("rest"), "line-parts")
    variants = (parts.join(_sized(shared), "rest").dropDuplicates(["rest", "line_key", "line_check"])
                .join(first, ["line_key", "line_check"])
                .select(F.struct("first", "line_key", "line_check", "quarter").alias("entry"), F.explode(F.expr(
                    "transform(sequence(0, char_length(quarter)), i -> xxhash64(rest, if(i = 0, quarter, "
                    "concat(substring(quarter, 1, i - 1), substring(quarter, i + 1)))))")).alias("variant")))
    groups = variants.groupBy("variant").agg(F.min("entry").alias("head"), F.max("entry").alias("last"))
    members = written(variants.join(groups.where("head <> last").select("variant", "head"), "variant")
                      .where("entry <> head")
                      .withColumn("near", F.levenshtein("entry.quarter", "head.quarter", 1) >= 0), "line-variants")
    key = ["entry.line_key", "entry.line_check"]
    near = written(members.where("near").select(*key).distinct(), "near-lines")
    rest = members.select("variant", "entry", *key).join(near, ["line_key", "line_check"], "left_anti")
    earlier = members.select("variant", F.col("entry").alias("other"))
    more = (rest.join(earlier, "variant").where("other.first < entry.first")
            .where(F.levenshtein("entry.quarter", "other.quarter", 1) >= 0).select("line_key", "line_check"))
    return near.union(more).distinct()


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep the earliest of all lines that are equal or within one edited character of an earlier line.

    Earlier means a smaller document id, then a smaller place in the text.  Lines of fewer than 20 characters must be
    equal, and blank lines stay.  Returns all columns with the text replaced, ``lines_before`` and
    ``lines_after`` (without blank lines); input columns with these names are replaced.  Null texts stay null.
    Rows without an id come first.  Rows that have both id and text in common count as one document, so
    each of them keeps the same lines.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.xxhash64(text_column).alias("text_key"))
    lines = (rows.select("id", "text_key", F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
             .where("trim(line) <> ''")
             .select("id", "text_key", "place", "line", F.char_length("line").alias("size"),
                     F.xxhash64("line").alias("line_key"), F.hash("line").alias("line_check")))
    first = written(lines.groupBy("line_key", "line_check")
                    .agg(F.min(F.struct("id", "text_key", "place")).alias("first")), "first-lines")
    kept = (first.join(_near_lines(lines, first), ["line_key", "line_check"], "left_anti")
            .groupBy(F.col("first.id").alias("kept_id"), F.col("first.text_key").alias("kept_key"))
            .agg(F.collect_list("first.place").alias("places")))
    # The one-element arrays bind the split text, so that it is split once and not once per line.
    result = F.expr("""transform(array(split(text, '\n', -1)), all -> transform(
        array(filter(sequence(0, size(all) - 1), i -> trim(all[i]) = '')),
        blank -> named_struct(
            'text', array_join(transform(array_sort(concat(blank, coalesce(places, array()))), i -> all[i]), '\n'),
            'before', size(all) - size(blank), 'after', coalesce(size(places), 0)))[0])[0]""")
    names = [c for c in docs.columns if c not in ("lines_before", "lines_after")]
    return (rows.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("text_key") == F.col("kept_key")), "left")
            .select("row", result.alias("result"))
            .select(*(F.col("result.text").alias(c) if c == text_column else F.col(f"row.`{c}`") for c in names),
                    F.coalesce("result.before", F.lit(0)).alias("lines_before"),
                    F.coalesce("result.after", F.lit(0)).alias("lines_after")))
