"""Apriori frequent itemset mining over listed skills (Agrawal and Srikant, 1994)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.hiring import is_hired, normalised_skills
from hireloom.operators.joins import skew_safe_semi_join
from hireloom.operators.keyed import union_all
from hireloom.operators.partitioning import repartition_if_underparallelized
from hireloom.sources.scratch import checkpointed

# Maximum number of frequent skills to inline in the query plan to prune infrequent skills early.
# Above this limit pruning is skipped, which is slower but gives the same results.
MAX_INLINED_SKILLS = 5_000


def _aggregate_totals(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.sum("candidates").alias("candidates"), F.sum("hired").alias("hired")
    )


def _extend_skill_sets(itemsets: DataFrame) -> DataFrame:
    """Extend ``skill_set`` with each remaining skill, keeping only later entries in ``skills``."""
    return itemsets.select("*", F.posexplode("skills").alias("index", "skill")).select(
        F.concat_ws(", ", "skill_set", "skill").alias("skill_set"),
        F.slice("skills", F.col("index") + 2, F.size("skills")).alias("skills"),
        "candidates",
        "hired",
    )


def frequent_skill_sets(candidates: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """Return every skill set with support of at least ``min_percent`` of all candidates.

    Sets are extended one skill at a time, in alphabetical order, and only frequent sets are
    extended. This avoids enumerating every subset of a very long skill list. Identical lists are
    pre-aggregated into one row.
    """
    is_frequent = F.col("candidates") * 100 >= candidates.count() * min_percent

    def find_frequent_sets(itemsets: DataFrame) -> tuple[DataFrame, int]:
        frequent = checkpointed(
            _aggregate_totals(itemsets, "skill_set").filter(is_frequent)
        )
        return frequent, frequent.count()

    baskets = candidates.select(
        F.sort_array(normalised_skills()).alias("skills"),
        F.lit(1).alias("candidates"),
        is_hired().cast("int").alias("hired"),
    )
    items = baskets.withColumn("skill_set", F.explode_outer("skills")).dropna(
        subset="skill_set"
    )
    frequent, num_frequent = find_frequent_sets(items)
    if num_frequent <= MAX_INLINED_SKILLS:
        common_skills = [row.skill_set for row in frequent.collect()]
        baskets = baskets.withColumn(
            "skills", F.filter("skills", lambda s: s.isin(common_skills))
        )

    distinct_baskets = repartition_if_underparallelized(
        checkpointed(_aggregate_totals(baskets, "skills"))
    )
    itemsets = _extend_skill_sets(
        distinct_baskets.withColumn("skill_set", F.lit(None).cast("string"))
    )
    levels = [frequent]
    # A frequent set of size k + 1 requires k + 1 frequent subsets of size k.
    while num_frequent > len(levels):
        extendable = itemsets.filter(F.size("skills") > 0)
        itemsets = _extend_skill_sets(
            checkpointed(
                skew_safe_semi_join(
                    extendable, frequent, "skill_set", spread_by="skills"
                )
            )
        )
        frequent, num_frequent = find_frequent_sets(itemsets)
        levels.append(frequent)
    return union_all(
        level.select("skill_set", F.lit(size).alias("set_size"), "candidates", "hired")
        for size, level in enumerate(levels, start=1)
    )
