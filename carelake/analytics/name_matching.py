"""Fuzzy name matching for accounts that likely belong to one person but share no identifier.

Names are never compared pairwise. Each is reduced to a match key that ignores case, accents, word
order, annotations and typos. Every account is matched to its key's representative in three location
blocks: district, region and global. The cost therefore stays linear even if a third of all
customers have the same name. Matching runs on IDs, and names are joined back only for matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    left,
    lit,
    lower,
    md5,
    monotonically_increasing_id,
    nullif,
    posexplode,
    product,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from carelake.analytics.identity import with_person_ids
from carelake.functions.text import normalize_text
from carelake.operators.dedup import dedup_by_key
from carelake.operators.joins import lookup_join
from carelake.operators.rows import union_all, with_computed_once
from carelake.session import materialize

# Matches quoted nicknames, and notes after a line break, a backslash or ", label:".
_ANNOTATION_PATTERN = r'(?s)"[^"]*+"|[\n\\].*+|,\s*+\p{L}++:.*+'

_ACCENTED, _PLAIN = "áéíóúüñ", "aeiouun"

# Phonetic mapping for letters that sound alike in Spanish and are often confused in writing.
_WRITTEN, _HEARD = "vz", "bs"

# A word is treated as a typo if a word one edit away is at least this many times as frequent.
_TYPO_FREQUENCY_RATIO = 10

# Blocking key columns for each location level, most specific first.
_LOCATION_BLOCKING_KEYS = {
    "district": ["region", "departamento"],
    "region": ["region"],
    "none": [],
}


def _normalize_name(name: Column | str) -> Column:
    """Lowercase a name and strip its accents and annotations."""
    unaccented = regexp_replace(translate(lower(name), _ACCENTED, _PLAIN), r"\p{M}", "")
    return regexp_replace(unaccented, _ANNOTATION_PATTERN, " ")


def _move_given_name_first(name: Column) -> Column:
    return regexp_replace(name, r"\A([^,]*+),(.*+)\z", "$2 $1")


def _extract_words(name: Column) -> Column:
    return regexp_extract_all(name, lit(r"\p{L}++"), 0)


def _tokenize_name(name: Column | str) -> Column:
    return _extract_words(_move_given_name_first(_normalize_name(name)))


def _key(words: Column | str) -> Column:
    return unhex(md5(array_join(sort_array(words), " ")))


def _build_spelling_corrections(words: DataFrame) -> DataFrame:
    """Map each `word` to a `standard` struct: its correction (or itself) and that word's frequency.

    Uses symmetric delete matching: two words are one typo apart if deleting at most one letter from
    each makes them equal, so only the most frequent word per deletion variant is needed.
    """
    word, length = col("word"), F.length("word")
    variant_hashes = transform(
        sequence(lit(1), length + 1),
        lambda pos: xxhash64(concat(left(word, pos - 1), substr(word, pos + 1))),
    )
    vocabulary = words.groupBy("word").agg(
        struct(count("*").alias("uses"), word).alias("own")
    )
    variants = vocabulary.select(
        "own", explode(array_distinct(variant_hashes)).alias("stem")
    )
    most_frequent = variants.groupBy("stem").agg(F.max("own").alias("rival"))

    best_candidate = F.max("rival")
    is_typo = best_candidate["uses"] >= col("own.uses") * _TYPO_FREQUENCY_RATIO
    return (
        lookup_join(variants, most_frequent, "stem")
        .groupBy("own")
        .agg(when(is_typo, best_candidate).otherwise(col("own")).alias("standard"))
        .select("own.word", "standard")
    )


def _with_corrected_names(accounts: DataFrame, total_accounts: int) -> DataFrame:
    """Add the `corrected` words and `name_share`, the estimated fraction of accounts with them."""
    words = accounts.select(
        "id_cliente", posexplode("words").alias("position", "written")
    )
    words = words.withColumn("word", translate("written", _WRITTEN, _HEARD))
    ordered_words = sort_array(collect_list(struct("position", "standard.word")))
    # Exclude the matched pair itself when estimating a word's frequency among other accounts.
    adjusted_frequency = greatest(col("standard.uses") - 2, lit(0.5))
    corrected = (
        lookup_join(words, materialize(_build_spelling_corrections(words)), "word")
        .groupBy("id_cliente")
        .agg(
            ordered_words["word"].alias("corrected"),
            product(adjusted_frequency / total_accounts).alias("name_share"),
        )
    )
    return accounts.join(corrected, "id_cliente")


def _explode_location_blocks(accounts: DataFrame) -> DataFrame:
    """Return one row per account and location block (`place`), skipping incomplete block keys."""

    def build_block_key(level: str) -> Column:
        parts = [
            nullif(normalize_text(column), lit(""))
            for column in _LOCATION_BLOCKING_KEYS[level]
        ]
        block_key = struct(
            lit(level).alias("kind"), concat_ws("\n", *parts).alias("name")
        )
        return when(isnotnull(concat(*parts)), block_key)

    exploded = accounts.withColumn(
        "place", explode(array(*map(build_block_key, _LOCATION_BLOCKING_KEYS)))
    )
    return exploded.filter(isnotnull("place"))


def _find_match_candidates(
    accounts: DataFrame, total_accounts: int, max_chance: float
) -> DataFrame:
    """Return the account-block rows whose `chance` of a coincidental match is at most `max_chance`.

    The minimum ID per match key and block is the representative and takes the group's minimum
    `chance`. The other accounts get that ID as `matched_id`. Applying the threshold first keeps
    common names out of the window.
    """
    block_sizes = (
        _explode_location_blocks(accounts.filter(size("words") > 0))
        .groupBy("place")
        .count()
    )
    blocks = materialize(
        block_sizes.withColumn("place_no", monotonically_increasing_id())
    )
    chance = (col("name_share") * col("count") / total_accounts).alias("chance")
    candidates = (
        lookup_join(
            _explode_location_blocks(_with_corrected_names(accounts, total_accounts)),
            blocks,
            "place",
        )
        .select("id_cliente", "corrected", "place_no", "place.kind", chance)
        .filter(col("chance") <= max_chance)
    )
    match_window = Window.partitionBy("key", "place_no")
    min_cols = {
        f"least_{name}": F.min(name).over(match_window)
        for name in ("id_cliente", "chance")
    }
    is_representative = col("id_cliente") == col("least_id_cliente")
    return (
        candidates.withColumn("key", _key("corrected"))
        .withColumns(min_cols)
        .select(
            *["id_cliente", "corrected", "place_no", "kind"],
            when(~is_representative, col("least_id_cliente")).alias("matched_id"),
            when(is_representative, col("least_chance"))
            .otherwise(col("chance"))
            .alias("chance"),
        )
    )


def _match_shortened_names(representatives: DataFrame) -> DataFrame:
    """Match each representative to those in its block whose name has one extra non-leading word."""
    words = col("corrected")
    join_keys = ["key", "place_no"]

    def key_without_word(omitted_position: Column) -> Column:
        return _key(F.filter(words, lambda _, position: position != omitted_position))

    short_keys = array_distinct(
        transform(sequence(lit(1), size(words) - 1), key_without_word)
    )
    long_names = representatives.filter(size(words) > 1).select(
        explode(short_keys).alias("key"),
        "place_no",
        col("id_cliente").alias("matched_id"),
    )
    short_names = representatives.withColumn("key", _key(words)).drop(
        "corrected", "matched_id"
    )
    match_count = count("*").over(Window.partitionBy(*join_keys))
    return long_names.join(short_names, join_keys).withColumn("rivals", match_count)


def _with_account_details(pairs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add `account` and `match` structs with the name and person ID for each side of the pair."""
    for key, side in {"id_cliente": "account", "matched_id": "match"}.items():
        details = struct("nombre", "person_id").alias(side)
        pairs = lookup_join(
            pairs, accounts.select(col("id_cliente").alias(key), details), key
        )
    return pairs


def match_names(
    customers: DataFrame, max_chance: float = 1e-5, second_account_rate: float = 0.1
) -> DataFrame:
    """Match accounts across identity clusters by name and location, for manual review.

    `chance` is the probability that an unrelated account matches equally well on name and
    `shared_place`. Pairs are returned if it is at most `max_chance`. It is independent of the
    customer count, unlike `confidence`, which weighs `second_account_rate` against the expected
    number of coincidental matches and is split evenly when a short name matches several longer
    ones. `difference` is `none`, `reordered`, `misspelt` or `shortened`.
    """
    accounts = with_person_ids(customers, "nombre", "region", "departamento")
    tokenized = materialize(accounts.withColumn("words", _tokenize_name("nombre")))
    total_accounts = max(tokenized.count(), 1)
    candidates = materialize(
        _find_match_candidates(tokenized, total_accounts, max_chance)
    )
    same_key_pairs = candidates.filter(isnotnull("matched_id")).withColumn(
        "rivals", lit(1)
    )
    candidate_pairs = union_all(
        [
            same_key_pairs,
            _match_shortened_names(candidates.filter(isnull("matched_id"))),
        ]
    )
    pairs = dedup_by_key(
        candidate_pairs, ["id_cliente", "matched_id"], ["chance", "kind"]
    )

    account, match = col("account"), col("match")
    matches = with_computed_once(
        _with_account_details(pairs, tokenized).filter(
            account["person_id"] != match["person_id"]
        ),
        words=_tokenize_name(account["nombre"]),
        matched_words=_tokenize_name(match["nombre"]),
    )
    difference = (
        when(size("words") < size("matched_words"), "shortened")
        .when(_key("words") != _key("matched_words"), "misspelt")
        .when(
            _extract_words(_normalize_name(account["nombre"]))
            != _extract_words(_normalize_name(match["nombre"])),
            "reordered",
        )
        .otherwise("none")
    )
    confidence = second_account_rate / (
        second_account_rate + col("chance") * total_accounts
    )
    return matches.select(
        "id_cliente",
        "account.nombre",
        "matched_id",
        match["nombre"].alias("matched_name"),
        difference.alias("difference"),
        col("kind").alias("shared_place"),
        "chance",
        (confidence / col("rivals")).alias("confidence"),
    )
