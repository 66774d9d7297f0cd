"""Remove runs of lines that occurred before, in the same document or an earlier one.

Winnowing picks, in every window of line-pair hashes, the smallest one as a
fingerprint.  Two runs of at least ``run`` equal lines therefore share a
fingerprint for certain, while only a part of all positions is joined.  From
the shared positions the match is extended to both sides, run by run of the
minimal length, and all but the first occurrence are removed.  Shorter runs
count if they have many words; each of these is a fingerprint of its own.
Everything is Spark SQL; only hashes travel until the texts are cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsurvey.llm.work_tables import WorkTables

#: Lines that are hashed into one fingerprint.
PAIR = 2


def remove_repeated_runs(docs: DataFrame, run: int = 3, words: int = 50) -> DataFrame:
    """``docs`` without later occurrences of equal lines in a row, if they are many or long.

    A run counts if it has at least ``run`` lines or more than ``words`` words.
    Lines count as equal if they differ in surrounding white space only; runs
    of blank lines alone are never removed.  Occurrences are ordered by
    ``doc_id`` (nulls first), then by line.  ``text`` holds what is left,
    ``n_lines`` and ``n_removed`` (long) count the lines before and what was
    taken; a text that was repeated as a whole becomes empty.  Null texts stay
    null, empty ones empty; rows equal in ``doc_id`` and ``text`` are one
    document and are all cut alike.  Other columns are kept, except ones named
    ``n_lines`` or ``n_removed``, which are replaced.
    """
    tables = WorkTables(docs.sparkSession, "lines")
    docs = docs.drop("n_lines", "n_removed")
    identity = F.xxhash64("text")
    span = run - PAIR
    # Written first, so that lambdas below read the array instead of making it anew for every entry.
    lines = tables.keep(docs.where("text <> ''").select("doc_id", identity.alias("key"), F.expr(
        "transform(transform(split(text, '\\n', -1), l -> trim(both ' \\t\\r' from l)),"
        " l -> if(l = '', struct(0L as h, 0 as n), struct(xxhash64(l) as h, size(split(l, '[ \\t\\r]+')) as n)))"
    ).alias("l"))).select("doc_id", "key", F.col("l.h").alias("h"), F.col("l.n").alias("n"))
    pairs = tables.keep(lines.where(F.size("h") >= run).select("doc_id", "key", "h", F.expr(
        f"transform(sequence(0, size(h) - {PAIR}), i -> struct(xxhash64(h[i], h[i + 1]) as f, i as at))"
    ).alias("g")))
    prints = pairs.select("doc_id", "key", "h", F.explode(F.expr(
        f"array_distinct(transform(sequence(0, size(g) - {span + 1}), i -> array_min(slice(g, i + 1, {span + 1}))))"
    )).alias("p"))
    # Each fingerprint with the lines that a run around it can reach.
    prints = tables.keep(prints.select(
        "doc_id", "key", F.col("p.f").alias("f"), F.expr(f"greatest(p.at - {span}, 0)").alias("start"),
        F.expr(f"slice(h, greatest(p.at - {span}, 0) + 1, p.at + {run} - greatest(p.at - {span}, 0))").alias("near"),
    ))
    shared = tables.keep(prints.groupBy("f").count().where("count > 1").select("f"))
    runs = prints.join(shared, "f").select("doc_id", "key", F.expr(
        f"explode(transform(sequence(0, greatest(size(near) - {run}, 0)), i -> struct(start + i as at, slice(near, i + 1, {run}) as lines)))"
    ).alias("r")).where("exists(r.lines, l -> l <> 0)")
    runs = runs.select("doc_id", "key", F.col("r.at").alias("at"), F.lit(run).alias("size"), F.xxhash64("r.lines").alias("w"))
    for size in range(1, run):
        long = lines.where(F.size("h") >= size).select("doc_id", "key", F.explode(F.expr(
            f"filter(transform(sequence(0, size(h) - {size}), i -> struct(i as at, xxhash64(slice(h, i + 1, {size})) as w,"
            f" aggregate(slice(n, i + 1, {size}), 0, (a, b) -> a + b) as n)), r -> r.n > {words})"
        )).alias("r"))
        runs = runs.union(long.select("doc_id", "key", "r.at", F.lit(size).alias("size"), "r.w"))
    runs = tables.keep(runs.distinct())
    first = tables.keep(
        runs.groupBy("size", "w").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "key", "at")).alias("first"))
        .where("n > 1").select("size", "w", "first")
    )
    later = runs.join(first, ["size", "w"]).where("struct(doc_id, key, at) <> first")
    # A run that overlaps its own first occurrence leaves that one whole.
    same = "doc_id <=> first.doc_id and key = first.key"
    gone = later.select("doc_id", "key", F.explode(F.expr(
        f"sequence(if({same}, greatest(at, first.at + size), at), at + size - 1)"
    )).alias("line"))
    gone = tables.result(gone.groupBy("doc_id", "key").agg(F.array_sort(F.collect_set("line")).alias("gone")))

    # The columns of docs stay in one struct, so their names can't clash with those used here.
    left = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("d"), identity.alias("own")).join(
        gone, F.expr("d.doc_id <=> doc_id and own = key"), "left"
    )
    # transform() over one entry binds the split text once for all pieces between removed lines.
    cut = (
        "transform(array(split(d.text, '\\n', -1)), lines -> array_join(flatten(transform("
        "filter(transform(sequence(0, size(gone)), k -> named_struct('a', if(k = 0, 0, gone[k - 1] + 1),"
        " 'b', if(k = size(gone), size(lines), gone[k]))), p -> p.b > p.a),"
        " p -> slice(lines, p.a + 1, p.b - p.a))), '\\n'))[0]"
    )
    columns = [F.expr(f"if(gone is null, d.text, {cut})").alias("text") if c == "text" else F.col(f"d.`{c}`").alias(c) for c in docs.columns]
    return left.select(
        *columns,
        F.expr("if(d.text is null, 0L, cast(size(split(d.text, '\\n', -1)) as long))").alias("n_lines"),
        F.expr("if(gone is null, 0L, cast(size(gone) as long))").alias("n_removed"),
    )
