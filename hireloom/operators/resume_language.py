"""Resume text analysis: department classification and taxonomy keyword suggestions."""

from datetime import date

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.functions.contacts import candidate_name, normalise_email, remove_contacts
from hireloom.functions.keywords import (
    WORD_CHARACTERS,
    extract_at_word_starts,
    remove_matched_keywords,
    remove_keywords,
)
from hireloom.operators.joins import broadcast_if_small, salted_left_join
from hireloom.operators.keyed import latest_per_key, top_per_group
from hireloom.operators.openings import resume_keywords
from hireloom.operators.outcomes import with_mailbox
from hireloom.sources.scratch import checkpointed

# Sum scores as fixed-point integers so that ties don't depend on floating-point summation order.
_FIXED_POINT_SCALE = 1 << 30


def _normalized_text() -> Column:
    """Lowercase the resume text and remove emails, links and phone numbers."""
    return remove_contacts(F.lower(F.coalesce("text", F.lit(""))))


def _predict_departments(inference_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Return ``(file, predicted_department)`` for resumes with a word in the training vocabulary.

    Picks the department whose complement (all other departments) gives the resume the lowest
    likelihood. The score decomposes into a term per word seen in the department and a term for its
    size, so the model stays sparse and a resume joins only to departments it shares a word with.
    """
    word_counts = checkpointed(
        train_df.select(
            F.col("known_department").alias("department"),
            F.explode("words").alias("word"),
        )
        .groupBy("word", "department")
        .count()
    )
    vocab_size, total_words = word_counts.agg(
        F.count_distinct("word"), F.zeroifnull(F.sum("count"))
    ).first()
    log_normalizers = word_counts.groupBy("department").agg(
        F.ln(total_words + vocab_size - F.sum("count")).alias("per_word")
    )

    def compute_gain(entry: Column) -> Column:
        complement_count = F.col("total") - entry["count"] + 1
        scaled_gain = (
            F.ln((F.col("total") + 1) / complement_count) * _FIXED_POINT_SCALE
        ).cast("bigint")
        return F.struct(
            entry["department"].alias("department"), scaled_gain.alias("gain")
        )

    gains_by_word = (
        word_counts.groupBy("word")
        .agg(
            F.sum("count").alias("total"),
            F.collect_list(F.struct("department", "count")).alias("seen"),
        )
        .select("word", F.transform("seen", compute_gain).alias("gains"))
    )
    words = inference_df.select("file", F.explode("words").alias("word"))
    known_word_count = F.sum("firsts").over(Window.partitionBy("file"))
    score = F.col("gain") / _FIXED_POINT_SCALE + F.col("known_words") * F.col(
        "per_word"
    )
    return (
        salted_left_join(words, gains_by_word, "word", spread_by="file")
        .select("file", F.posexplode("gains"))
        .groupBy("file", "col.department")
        .agg(
            F.sum("col.gain").alias("gain"),
            F.count_if(F.col("pos") == 0).alias("firsts"),
        )
        .withColumn("known_words", known_word_count)
        .join(broadcast_if_small(log_normalizers), "department")
        .groupBy("file")
        .agg(
            F.max(F.struct(score, "department"))["department"].alias(
                "predicted_department"
            )
        )
    )


def route_resumes_to_departments(
    candidates: DataFrame, resumes: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the department for each resume received on or after ``cutoff``.

    Trains a complement naive Bayes model (Rennie et al., 2003) on all words and departments of
    earlier resumes that match a known candidate. Resumes with only out-of-vocabulary words fall
    back to the most frequent department in the training set.
    """
    department_lookup = latest_per_key(
        candidates.select(
            normalise_email("email").alias("mailbox"),
            "applied_date",
            "id",
            "department",
        ),
        key=["mailbox"],
        order=["applied_date", "id"],
    ).select("mailbox", F.col("department").alias("known_department"))
    tokenized = checkpointed(
        with_mailbox(resumes).select(
            "file",
            "mailbox",
            F.array_distinct(
                F.regexp_extract_all(_normalized_text(), F.lit(r"\p{L}+"), 0)
            ).alias("words"),
            (F.to_date("received_at") < cutoff).alias("is_past"),
        )
    )
    labelled = checkpointed(
        salted_left_join(tokenized, department_lookup, "mailbox", spread_by="file")
    )
    train_df = labelled.filter(F.col("is_past") & F.isnotnull("known_department"))
    inference_df = labelled.filter(~F.col("is_past"))
    majority_class = train_df.agg(
        F.mode("known_department", deterministic=True)
    ).scalar()
    return inference_df.join(
        _predict_departments(inference_df, train_df), "file", "left"
    ).select(
        "file",
        "known_department",
        F.coalesce("predicted_department", majority_class).alias(
            "predicted_department"
        ),
    )


def _extract_ngrams(text_col: str, max_n: int) -> Column:
    """Extract distinct n-grams of 1 to ``max_n`` words separated by single spaces."""
    word_pattern = rf"\p{{L}}[{WORD_CHARACTERS}]++"
    ngrams = [
        extract_at_word_starts(text_col, " ".join([word_pattern] * (1 + i)))
        for i in range(max_n)
    ]
    return F.array_distinct(F.concat(*ngrams))


def _g_statistic(
    count_ab: Column, count_a: Column, count_b: Column, total: Column
) -> Column:
    """Compute the 2x2 log-likelihood ratio (Dunning, 1993) from joint and marginal counts."""

    def sum_xlogx(*counts: Column) -> Column:
        return sum(F.zeroifnull(count * F.log(count)) for count in counts)

    cell_term = sum_xlogx(
        count_ab,
        count_a - count_ab,
        count_b - count_ab,
        total - count_a - count_b + count_ab,
    )
    return 2 * (
        cell_term
        - sum_xlogx(count_a, total - count_a, count_b, total - count_b)
        + sum_xlogx(total)
    )


def _skills_and_phrases(
    resumes: DataFrame, taxonomy: DataFrame, max_n: int
) -> DataFrame:
    """Extract ``skills``, non-taxonomy ``phrases`` and the sender name per readable resume."""
    stop_words = set(StopWordsRemover.loadDefaultStopWords("english"))
    has_second_line = F.col("text").rlike(r"\S[^\S\r\n]*+[\r\n]\s*+\S")
    tokenized = checkpointed(
        resume_keywords(resumes, taxonomy, "text")
        .withColumn(
            "unknown",
            remove_keywords(
                remove_matched_keywords(_normalized_text(), "hits"), stop_words
            ),
        )
        .select(
            "file",
            "hits",
            _extract_ngrams("unknown", max_n).alias("phrases"),
            F.when(has_second_line, F.lower(candidate_name("text")))
            .otherwise("")
            .alias("sender"),
        )
    )
    taxonomy_by_keyword = taxonomy.withColumn("hit", F.explode("keywords")).groupBy(
        "hit"
    )
    hits = tokenized.select("file", F.explode("hits").alias("hit"))
    skills = (
        salted_left_join(
            hits,
            taxonomy_by_keyword.agg(F.collect_set("skill").alias("skills")),
            "hit",
            "file",
        )
        .groupBy("file")
        .agg(F.array_distinct(F.flatten(F.collect_list("skills"))).alias("skills"))
    )
    return checkpointed(tokenized.drop("hits").join(skills, "file", "left"))


def suggest_taxonomy_keywords(
    resumes: DataFrame,
    taxonomy: DataFrame,
    top_n: int = 10,
    max_phrase_words: int = 3,
    min_resumes: int = 5,
    min_lift: float = 1.5,
    min_g_statistic: float = 15.1,
) -> DataFrame:
    """Return the ``top_n`` non-taxonomy phrases most strongly associated with each skill name.

    In the output, ``resumes`` counts resumes with both the phrase and the skill, ``lift`` is how
    much more likely the skill is given the phrase, and ``new_matches`` counts resumes that would
    gain the skill if the phrase were added. Existing keywords and stop words are removed from the
    text first, so neither they nor their fragments are suggested.

    Phrases have up to ``max_phrase_words`` words. Each must co-occur with its skill in at least
    ``min_resumes`` resumes and meet ``min_lift`` and ``min_g_statistic`` (the default corresponds
    to p = 0.0001). Phrases that only occur in sender names are excluded.
    """
    features_df = _skills_and_phrases(resumes, taxonomy, max_phrase_words)
    total = F.lit(features_df.count())
    skill_stats = (
        features_df.select(F.explode("skills").alias("skill")).groupBy("skill").count()
    )
    occurrences = features_df.withColumn("phrase", F.explode("phrases"))
    phrase_stats = checkpointed(
        occurrences.groupBy("phrase")
        .agg(
            F.count("*").alias("with_phrase"),
            F.bit_xor(F.xxhash64("file")).alias("holders"),
            F.bool_and(F.contains("sender", "phrase")).alias("is_name"),
        )
        .filter((F.col("with_phrase") >= min_resumes) & ~F.col("is_name"))
    )
    joint_count = F.col("resumes")
    skill_count = F.col("with_skill")
    phrase_count = F.col("with_phrase")
    suggestions = (
        salted_left_join(
            occurrences.select("file", "skills", "phrase"),
            phrase_stats,
            "phrase",
            "file",
        )
        .filter(F.isnotnull("with_phrase"))
        .withColumn("skill", F.explode("skills"))
        .groupBy("skill", "phrase", "with_phrase", "holders")
        .agg(F.count("*").alias("resumes"))
        .filter(joint_count >= min_resumes)
        .join(skill_stats.toDF("skill", "with_skill"), "skill")
        .select(
            "skill",
            "phrase",
            "holders",
            "resumes",
            (phrase_count - joint_count).alias("new_matches"),
            ((joint_count / phrase_count) / (skill_count / total)).alias("lift"),
            _g_statistic(joint_count, skill_count, phrase_count, total).alias(
                "evidence"
            ),
        )
        .filter((F.col("lift") >= min_lift) & (F.col("evidence") >= min_g_statistic))
    )
    # Phrases that occur in exactly the same resumes are redundant, so keep only the longest.
    dedup_window = Window.partitionBy("skill", "holders").orderBy(
        F.desc(F.length("phrase")), "phrase"
    )
    deduplicated = suggestions.withColumn(
        "copy", F.row_number().over(dedup_window)
    ).filter("copy = 1")
    top_phrases = top_per_group(
        deduplicated, ["skill"], [F.desc("evidence"), "phrase"], top_n
    )
    return top_phrases.select(
        "skill", "rank", "phrase", "resumes", "new_matches", "lift", "evidence"
    )
