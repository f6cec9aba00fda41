"""Build a title dimension that normalizes free-text titles to a standard role and a seniority level.

Standard roles are learned from the data. A title's core is its first part with unambiguous seniority
words removed, and a core with enough postings is a known role. Each core is mapped to the most likely
known role, allowing for one typo correction and the removal of ambiguous seniority words. Unmatched
titles fall back to the longest standard role they contain. All matching uses equi-joins, so titles are
never compared pairwise, and roles can be any length.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    nullif,
    overlay,
    posexplode,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from starload.functions.ids import mint_id
from starload.functions.text import recode, strip_whitespace
from starload.models.features import tokenize
from starload.operators.conform import union_by_name
from starload.operators.dedup import first_per_key
from starload.operators.joins import lookup_join
from starload.postings.dataset import read_table
from starload.scratch import materialize, materialize_with_metrics

# Common abbreviations in job titles.
ABBREVIATIONS = {
    "assoc": "associate",
    "asst": "assistant",
    "dev": "developer",
    "eng": "engineer",
    "engr": "engineer",
    "jnr": "junior",
    "jr": "junior",
    "mgr": "manager",
    "snr": "senior",
    "sr": "senior",
}
# Keywords for each seniority level. If a title matches several levels, the first listed takes precedence.
SENIORITY_WORDS = {
    "intern": ["intern", "internship", "trainee", "apprentice"],
    "principal": ["principal", "distinguished"],
    "lead": ["lead", "iv"],
    "senior": ["senior", "iii"],
    "junior": ["junior", "entry", "graduate", "i"],
    "mid": ["mid", "intermediate", "ii"],
}
DEFAULT_SENIORITY = "mid"
# Words that describe employment terms rather than the role.
EMPLOYMENT_TERMS_WORDS = [
    "level",
    "remote",
    "hybrid",
    "onsite",
    "temporary",
    "freelance",
]
# Seniority and employment words that can also be part of a role, as in "data entry clerk" or "remote sensing analyst".
AMBIGUOUS_WORDS = [
    "distinguished",
    "entry",
    "graduate",
    "hybrid",
    "intermediate",
    "lead",
    "mid",
    "principal",
    "remote",
]
# Ranks that need a functional area to form a role: "Manager, Payroll" becomes "payroll manager".
RANKS = [
    "coordinator",
    "director",
    "head",
    "manager",
    "specialist",
    "supervisor",
    "vice president",
    "vp",
]

MIN_ROLE_POSTINGS = 3
# A spelling is treated as a typo if a similar one is this many times as frequent.
TYPO_ODDS = 20

_LEVEL_PATTERN = r"\b(entry|mid)\W+level\b"
_PART_SEPARATOR_PATTERN = r"\s+[-–—/]\s+|[,:;|()\[\]]"


def _title_words(text: Column) -> Column:
    return transform(tokenize(text), lambda word: recode(word, ABBREVIATIONS))


def _remove_words(text: Column, stop_words: list[str]) -> Column:
    return array_join(
        F.filter(split(text, " "), lambda word: ~word.isin(["", *stop_words])), " "
    )


def _role_text(part: Column) -> Column:
    modifiers = {*EMPLOYMENT_TERMS_WORDS}.union(*SENIORITY_WORDS.values())
    text = regexp_replace(array_join(_title_words(part), " "), _LEVEL_PATTERN, "")
    return _remove_words(text, sorted(modifiers.difference(AMBIGUOUS_WORDS)))


def parse_titles(titles: DataFrame) -> DataFrame:
    """Add each title's `core`, and a `specialty` built from its remaining parts."""
    normalized_parts = array_remove(
        transform(
            split(strip_whitespace(col("title")), _PART_SEPARATOR_PATTERN), _role_text
        ),
        "",
    )
    parts = F.filter("texts", lambda text: _remove_words(text, AMBIGUOUS_WORDS) != "")
    num_core_parts = when(get("parts", 0).isin(RANKS), 2).otherwise(1)
    core = nullif(
        array_join(reverse(F.slice("parts", 1, num_core_parts)), " "), lit("")
    )
    specialty = array_join(F.slice("parts", num_core_parts + 1, size("parts")), ", ")
    return (
        titles.withColumn("texts", normalized_parts)
        .withColumn("parts", parts)
        .select(
            *titles.columns,
            coalesce(core, get("texts", 0)).alias("core"),
            nullif(specialty, lit("")).alias("specialty"),
        )
    )


def _with_deletion_variants(df: DataFrame, word_col: str) -> DataFrame:
    """Explode each word into hashed variants with at most one deletion. Words one typo apart share a `spelling`."""
    positions = sequence(lit(1), length(word_col) + 1)
    variant_hashes = transform(
        positions, lambda pos: xxhash64(overlay(word_col, lit(""), pos, 1))
    )
    return df.withColumn("spelling", explode(array_distinct(variant_hashes)))


def _generate_spelling_candidates(
    cores: DataFrame, known_roles: DataFrame
) -> DataFrame:
    """Generate candidate `text` for each core by replacing one word with a similar word from a known role."""
    tokens = cores.select("core", posexplode(split("core", " ")).alias("place", "word"))
    vocabulary = known_roles.select(
        explode(split("role", " ")).alias("meant")
    ).distinct()
    vocabulary, metrics = materialize_with_metrics(
        vocabulary, longest=zeroifnull(F.max(length("meant")))
    )
    input_words = (
        tokens.select("word")
        .filter(length("word") <= metrics["longest"] + 1)
        .distinct()
    )
    word_pairs = _with_deletion_variants(input_words, "word").join(
        _with_deletion_variants(vocabulary, "meant"), "spelling"
    )
    typos = word_pairs.filter(
        "word != meant AND 2 * levenshtein(word, meant) <= length(meant) AND length(meant) > 2"
    )
    corrections = lookup_join(
        tokens,
        typos.groupBy("word").agg(collect_set("meant").alias("options")),
        ["word"],
        "inner",
    )
    corrected_words = expr(
        "transform(split(core, ' '), (typed, n) -> if(n = place, meant, typed))"
    )
    return corrections.withColumn("meant", explode("options")).select(
        "core", array_join(corrected_words, " ").alias("text")
    )


def _match_cores_to_roles(cores: DataFrame, min_postings: int) -> DataFrame:
    """Return the best known `role` for each core that has a match, preferring roles without ambiguous words."""
    known_roles = cores.filter(col("postings") >= min_postings).toDF("role", "support")
    candidates = union_by_name(
        cores.selectExpr("core", "core AS text", "1 AS odds"),
        _generate_spelling_candidates(cores, known_roles).withColumn(
            "odds", lit(TYPO_ODDS)
        ),
    ).withColumn("bare", _remove_words(col("text"), AMBIGUOUS_WORDS))
    matches = lookup_join(
        candidates.withColumn("role", explode(array("bare", "text"))),
        known_roles,
        ["role"],
        "inner",
    )
    ranked = matches.selectExpr(
        "core", "role", "role != bare AS doubtful", "-support / odds AS rarity"
    )
    return first_per_key(ranked, ["core"], ["doubtful", "rarity", "role"]).select(
        "core", "role"
    )


def _find_contained_roles(
    titles: DataFrame, roles: DataFrame, ngram_sizes: list[int]
) -> DataFrame:
    """Find the longest role in each title, breaking ties by frequency. Only n-grams of the given sizes are checked."""
    ngram_size = explode(lit(sorted(ngram_sizes)).cast("array<int>")).alias("size")
    ngrams = transform(
        "words", lambda _, i: array_join(F.slice("words", i + 1, col("size")), " ")
    )
    tokenized = titles.select(
        "title",
        tokenize(concat_ws(" ", "core", "specialty")).alias("words"),
        ngram_size,
    )
    matches = lookup_join(
        tokenized.select("title", explode(ngrams).alias("role")),
        roles,
        ["role"],
        "inner",
    )
    ranked = matches.selectExpr(
        "title", "role AS contained", "-length(role) AS brevity", "-support AS rarity"
    )
    return first_per_key(ranked, ["title"], ["brevity", "rarity", "contained"]).select(
        "title", "contained"
    )


def build_title_dimension(
    facts: DataFrame, min_postings: int = MIN_ROLE_POSTINGS
) -> DataFrame:
    """Return one row per distinct title. A title that matches no standard role uses its core as the role.

    A standard role requires at least `min_postings` postings. Increase it for fewer, broader roles.
    """
    title_counts = (
        facts.filter(isnotnull("title"))
        .groupBy("title")
        .agg(count("*").alias("postings"))
    )
    titles = materialize(parse_titles(title_counts))
    cores = materialize(
        titles.filter(isnotnull("core"))
        .groupBy("core")
        .agg(F.sum("postings").alias("postings"))
    )
    titles, metrics = materialize_with_metrics(
        lookup_join(titles, _match_cores_to_roles(cores, min_postings), ["core"]),
        role_sizes=collect_set(array_size(split("role", " "))),
    )
    roles = (
        titles.filter(isnotnull("role"))
        .groupBy("role")
        .agg(F.sum("postings").alias("support"))
    )
    fallback_roles = _find_contained_roles(
        titles.filter(isnull("role")), roles, metrics["role_sizes"]
    )

    role = coalesce("role", "contained", "core")
    non_role_words = array_except(
        _title_words(col("title")), tokenize(coalesce("role", "core", lit("")))
    )
    non_role_words = array_append(
        non_role_words, regexp_extract(lower("title"), _LEVEL_PATTERN, 1)
    )
    levels = [
        when(arrays_overlap("spare", lit(keywords)), level)
        for level, keywords in SENIORITY_WORDS.items()
    ]
    return (
        titles.join(fallback_roles, "title", "left")
        .withColumn("spare", non_role_words)
        .select(
            mint_id(col("title")).alias("title_id"),
            "title",
            mint_id(role).alias("role_id"),
            role.alias("role"),
            coalesce(*levels, lit(DEFAULT_SENIORITY)).alias("seniority"),
            "specialty",
            coalesce("role", "contained").isNotNull().alias("is_standard_role"),
            "postings",
        )
    )


def canonical_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the title dimension from a dataset's fact table."""
    return build_title_dimension(read_table(spark, data_dir, "fact_job"))
