"""Sequence-variant read matrix: long form and lookup tables.

The matrix has four id columns and then one read-count column per sample,
whose names are not known in advance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsurvey import schemas
from fieldsurvey.functions import columns as X


def sample_columns(taxa: DataFrame, id_cols: list[str] = schemas.TAXA_ID_COLUMNS) -> list[str]:
    """Every column that is not an id column, whatever its name."""
    return [c for c in taxa.columns if c not in id_cols]


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def melt_taxa(taxa: DataFrame, id_cols: list[str] = schemas.TAXA_ID_COLUMNS) -> DataFrame:
    """One row per (variant, sample) with ``sample_id`` and ``num_reads``; zeros and nulls stay.

    The unpivot is a narrow operation: no shuffle, one output row per input
    row and sample column.
    """
    samples = sample_columns(taxa, id_cols)
    base = taxa.select(
        *[F.col(_quoted(c)) for c in id_cols],
        *[F.col(_quoted(c)).cast("long").alias(c) for c in samples],
    )
    if not samples:
        return base.select(
            *id_cols, F.lit(None).cast("string").alias("sample_id"), F.lit(None).cast("long").alias("num_reads")
        ).limit(0)
    long = base.unpivot(
        [F.col(_quoted(c)) for c in id_cols],
        [F.col(_quoted(c)) for c in samples],
        "sample_id",
        "num_reads",
    )
    return long.select(*[F.col(_quoted(c)) for c in id_cols], "sample_id", "num_reads")


def asv_table(taxa: DataFrame) -> DataFrame:
    """``ASV_ID, Sequence``; repeated sequences stay separate rows."""
    return taxa.select("ASV_ID", "Sequence")


def taxon_table(taxa: DataFrame) -> DataFrame:
    """``ASV_ID, Confidence, Taxon``; the lineage text is kept whole."""
    return taxa.select("ASV_ID", F.col("Confidence").cast("double").alias("Confidence"), "Taxon")


def distinct_asvs(long: DataFrame) -> DataFrame:
    """Distinct ``ASV_ID`` values of the long table."""
    return long.select("ASV_ID").distinct()


def reads_per_sample(long: DataFrame) -> DataFrame:
    """Per sample: total reads, variants seen (reads > 0), zero and missing cells.

    A partial aggregation per sample, so the shuffle carries one row per
    sample and task whatever the number of variants.
    """
    reads = F.col("num_reads")
    return long.groupBy("sample_id").agg(
        F.coalesce(F.sum(reads), F.lit(0)).cast("long").alias("total_reads"),
        F.count_if(reads > 0).cast("long").alias("n_variants"),
        F.count_if(reads == 0).cast("long").alias("n_zero"),
        F.count_if(reads.isNull()).cast("long").alias("n_missing"),
    )


def lineage_levels(taxon: Column | str) -> Column:
    """The lineages that a taxon belongs to, from its broadest rank to its full depth.

    Ranks are separated by ``;`` and lose the white space around them.  The
    first empty rank ends the lineage; without any rank it is ``Unassigned``.
    """
    ranks = F.transform(F.split(taxon, ";"), X.trimmed)
    empty = F.array_position(ranks, "")
    known = F.when(empty > 0, F.slice(ranks, 1, (empty - 1).cast("int"))).otherwise(ranks)
    known = F.when(F.size(known) > 0, known).otherwise(F.array(F.lit("Unassigned")))
    return F.transform(F.sequence(F.lit(1), F.size(known)), lambda k: F.array_join(F.slice(known, 1, k), ";"))


def level_reads(matrix: DataFrame) -> DataFrame:
    """Variants, reads and share of reads per sample and lineage, at every taxonomic level.

    Variants are added up per full taxon before these are spread over their
    levels, so the rows that move don't grow with the number of variants.
    """
    taxa = melt_taxa(matrix).where("num_reads > 0").groupBy("sample_id", "Taxon").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("num_reads").alias("reads")
    )
    levels = taxa.select("sample_id", "variants", "reads", F.posexplode(lineage_levels("Taxon")).alias("above", "lineage"))
    found = levels.groupBy("sample_id", "lineage", (F.col("above") + 1).alias("level")).agg(
        F.sum("variants").alias("n_variants"), F.sum("reads").alias("n_reads")
    )
    everything = F.sum(F.when(F.col("level") == 1, F.col("n_reads"))).over(Window.partitionBy("sample_id"))
    return found.withColumn("perc", F.lit(100.0) * F.col("n_reads") / everything)


def _chance_unseen(reads: Column, total: Column, depth: int) -> Column:
    """Chance that none of ``reads`` reads is among ``depth`` drawn from ``total`` without replacement.

    A product over the smaller of the two numbers, so at most ``depth`` factors,
    which stays precise where factorials of large totals would not.
    """
    few, many = F.least(reads, F.lit(depth)), F.greatest(reads, F.lit(depth))
    factors = F.sequence(F.lit(0).cast("long"), few - 1)
    left = lambda i: F.greatest(total - many - i, F.lit(0)) / (total - i)
    return F.aggregate(factors, F.lit(1.0), lambda chance, i: chance * left(i))


def sample_diversity(matrix: DataFrame, depth: int = 1000) -> DataFrame:
    """Shannon and Simpson diversity per sample, and the variants expected among ``depth`` of its reads.

    Samples without reads are left out; samples with fewer than ``depth`` have
    no expected number.  Variants with equal reads are counted first: a sample
    of n reads has at most about the square root of 2n such counts.
    """
    if depth < 1:
        raise ValueError("depth must be at least 1")
    counts = melt_taxa(matrix).where("num_reads > 0").groupBy("sample_id", "num_reads").agg(F.count(F.lit(1)).alias("held"))
    reads, held, total = F.col("num_reads"), F.col("held"), F.col("total")
    counts = counts.withColumn("total", F.sum(reads * held).over(Window.partitionBy("sample_id")))
    share = reads / total
    seen = F.when(total >= depth, held * (F.lit(1.0) - _chance_unseen(reads, total, depth)))
    return counts.groupBy("sample_id", F.col("total").alias("n_reads")).agg(
        F.sum(held).alias("n_variants"), F.sum(held * share * F.log(total / reads)).alias("shannon"),
        (F.lit(1.0) - F.sum(held * share * share)).alias("simpson"), F.sum(seen).alias("expected"),
    ).select(
        "sample_id", "n_reads", "n_variants", "shannon", "simpson",
        F.when(F.col("expected").isNotNull(), F.least("expected", F.col("n_variants").cast("double"), F.lit(float(depth)))).alias("rarefied_variants"),
    )
