"""Pseudonymization of personal data (PII) with keyed, realistic surrogates in pure Spark expressions.

The patterns in :mod:`entities` detect email and IP addresses, phone, card, bank account and social
security numbers, access keys, secrets and person names. Across the whole table, all mentions of an
entity map to the same surrogate, different entities map to different surrogates, and no surrogate
collides with a real value detected in the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm import entities, surrogate_shapes
from stationlake.llm.frames import pack_row, unpack_row
from stationlake.operators.joins import skew_join
from stationlake.session import materialize

_MAX_ATTEMPTS = 4096


def replace_personal_data(
    docs: DataFrame,
    key: str,
    text_column: str = "text",
    count_column: str | None = "n_replaced",
) -> DataFrame:
    """Replace PII with surrogates and write the replacement count to ``count_column``, if set.

    A surrogate preserves the entity's type, gender and script and the mention's separators and
    casing. When a person is detected in a text, standalone mentions of their given name or surname
    in that text are also replaced. All other content is unchanged, including null and empty texts.
    Long texts are not truncated, and duplicate rows produce identical output. Other columns pass
    through, unless ``count_column`` overwrites one.

    Only texts containing PII are materialized and shuffled. The same key produces the same
    surrogates on another table, except for the few entities that collide there.

    :param key: Secret key. Anyone who has it can verify guesses of the original values. It appears
        in query plans and their logs.
    """
    if not key:
        raise ValueError("Surrogates need a key.")
    packed = pack_row(docs)
    text = F.col("row")[text_column]
    has_pii = has_personal_data(text)
    split_docs = materialize(
        _split_at_mentions(packed.filter(has_pii), text_column), "personal-data"
    )
    mentions = materialize(_explode_mentions(split_docs), "mentions")
    mapping = assign_surrogates(mentions.select("kind", "value"), key)

    join_key = F.concat_ws(" ", "kind", "value").alias("entity")
    resolved = skew_join(
        mentions.select("*", join_key),
        mapping.select(join_key, "surrogate"),
        "entity",
        ["doc", "place"],
    )
    formatted = surrogate_shapes.format_surrogate(
        F.col("kind"), F.col("mention"), F.col("surrogate")
    )
    sorted_replacements = F.sort_array(
        F.collect_list(F.struct("place", formatted.alias("written")))
    )
    replacements_by_doc = resolved.groupBy("doc").agg(
        sorted_replacements["written"].alias("new")
    )
    replacements = F.coalesce("new", F.array())
    rewritten_text = F.array_join(
        F.zip_with("gaps", replacements, lambda gap, word: F.concat_ws("", gap, word)),
        "",
    )

    def build_output(df: DataFrame, new_text: Column, count: Column) -> DataFrame:
        extra_columns = {count_column: count} if count_column else {}
        return unpack_row(df, {text_column: new_text} | extra_columns)

    rewritten_docs = build_output(
        split_docs.join(replacements_by_doc, "doc", "left"),
        rewritten_text,
        F.size(replacements),
    )
    return build_output(packed.filter(~has_pii), text, F.lit(0)).union(rewritten_docs)


def has_personal_data(text: Column) -> Column:
    """Return whether a text contains an identifier or a person name (false for null).

    A cheap prefilter lets most texts skip the full patterns.
    """
    is_confirmed = text.rlike(entities.ANY_IDENTIFIER_PATTERN) | text.rlike(
        entities.PERSON_PATTERN
    )
    return F.when(text.rlike(entities.PII_PREFILTER_PATTERN), is_confirmed).otherwise(
        False
    )


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``(kind, value)``.

    Candidates are generated in an order determined by the key. A candidate is rejected if it equals
    a real value, is already assigned or loses a tie-break with another entity. Entities that remain
    unassigned are retried with more candidates.
    """
    pending = materialize(values.distinct(), "entities")
    reserved = pending.select(F.col("value").alias("surrogate"))
    assigned = []
    first_attempt, last_attempt = 0, 0
    while True:
        candidates = _generate_candidates(
            pending, key, first_attempt, last_attempt
        ).unionByName(reserved, allowMissingColumns=True)
        accepted = candidates.groupBy("surrogate").agg(
            F.min("claim").alias("claim"),
            F.every(F.col("claim").isNotNull()).alias("is_free"),
        )
        accepted = accepted.filter("is_free").select("claim.*", "surrogate")
        earliest = F.min_by("surrogate", "attempt").alias("surrogate")
        assigned.append(
            materialize(accepted.groupBy("kind", "value").agg(earliest), "surrogates")
        )
        if assigned[-1].count() == pending.count():
            return reduce(DataFrame.union, assigned)
        if last_attempt >= _MAX_ATTEMPTS:
            raise ValueError(
                "Some kind of identifier has too few free values for its entities."
            )
        pending = materialize(
            pending.join(assigned[-1], ["kind", "value"], "anti"), "entities"
        )
        reserved = reserved.union(assigned[-1].select("surrogate"))
        first_attempt = last_attempt + 1
        last_attempt = 4 * last_attempt + 15


def _generate_candidates(
    pending: DataFrame, key: str, first_attempt: int, last_attempt: int
) -> DataFrame:
    attempts = pending.withColumn(
        "attempt", F.explode(F.sequence(F.lit(first_attempt), F.lit(last_attempt)))
    )
    seed = F.sha2(F.concat_ws("\n", F.lit(key), "kind", "attempt", "value"), 256)
    surrogate = surrogate_shapes.generate_surrogate(
        *map(F.col, ("kind", "value", "attempt", "seed")), key
    )
    return attempts.withColumn("seed", seed).select(
        surrogate.alias("surrogate"),
        F.struct("attempt", "kind", "value").alias("claim"),
    )


def _split_at_mentions(df: DataFrame, text_column: str) -> DataFrame:
    """Split each text into PII ``mentions`` and the surrounding segments (``gaps``).

    The ``female`` and ``male`` columns list the given names that follow a gendered title.
    """
    text = F.col("row")[text_column]
    person_names = F.array_join(
        F.regexp_extract_all(text, F.lit(entities.PERSON_PATTERN), 1), " "
    )
    df = df.withColumn("people", person_names)
    people = F.col("people")
    # Sort descending so that a hyphenated name is matched before its first component.
    names_pattern = F.array_join(
        F.sort_array(F.array_distinct(F.split(people, " ")), asc=False), "|"
    )
    pattern = F.concat(
        F.lit(
            rf"{entities.ANY_IDENTIFIER_PATTERN}|(?=\p{{Lu}}){entities.WORD_START}(?:"
        ),
        F.coalesce(F.nullif(names_pattern, F.lit("")), F.lit("(?!)")),
        F.lit(f"){entities.WORD_END}"),
    )

    def extract_titled_names(gender: str) -> Column:
        titled_name_pattern = f"{entities.build_title_pattern(gender)}({entities.NAME_WORD_PATTERN}) {entities.NAME_WORD_PATTERN}"
        search_text = F.when(people != "", text).otherwise("")
        return F.array_distinct(
            F.regexp_extract_all(search_text, F.lit(titled_name_pattern), 1)
        ).alias(gender)

    return df.withColumn("pattern", pattern).select(
        F.monotonically_increasing_id().alias("doc"),
        F.col("row").withField(f"`{text_column}`", F.lit("")).alias("row"),
        F.regexp_extract_all(text, F.col("pattern"), 0).alias("mentions"),
        F.split(text, F.col("pattern")).alias("gaps"),
        extract_titled_names("female"),
        extract_titled_names("male"),
    )


def _explode_mentions(split_docs: DataFrame) -> DataFrame:
    """Return one row per mention with its ``doc``, index (``place``), ``kind`` and ``value``."""
    mention = F.col("mention")
    kind = F.when(F.lit(False), "")
    for name, pattern in entities.IDENTIFIER_PATTERNS.items():
        kind = kind.when(mention.rlike(f"^(?:{pattern})$"), name)
    kind = kind.when(mention.rlike(r"\d"), "secret")
    for gender in ("female", "male"):
        kind = kind.when(
            mention.rlike(f"^{entities.build_given_name_pattern(gender)}$"), gender
        )
    for gender in ("female", "male"):
        kind = kind.when(F.array_contains(gender, mention), gender)
    kind = kind.when(
        mention.rlike(entities.FEMALE_SURNAME_PATTERN), "female_surname"
    ).otherwise("surname")
    exploded = split_docs.select(
        "doc", "female", "male", F.posexplode("mentions").alias("place", "mention")
    )
    exploded = exploded.select("doc", "place", "mention", kind.alias("kind"))
    return exploded.withColumn(
        "value", surrogate_shapes.canonicalize_mention(F.col("kind"), mention)
    )
