"""Document quality rules kept as a ledger of failure bits and measurements.

Every rule is evaluated once per document. A document's failures are the bits of
one integer, stored beside the measurements they come from. A policy names the
rules that reject; applying another policy, or asking what each rule costs, reads
only the stored bits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = "[ \\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Rule:
    """A reason to reject a document: ``fails`` is SQL over the measurements."""

    name: str
    fails: str


# A rule's position is its bit, so new rules go to the end and none is ever removed.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule("many_symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("long_words", "word_chars > 20 * n_words"),
)

# The rules that each published version of the policy rejects by.
POLICIES = {
    "basic": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "many_symbols"),
}


def policy_mask(names: tuple[str, ...]) -> int:
    """The bits of the named rules. An unknown name raises ValueError."""
    order = [rule.name for rule in RULES]
    return sum(1 << order.index(name) for name in set(names))


def _repeated_words(words: str) -> Column:
    """How many words lie in a window of REPEAT_WINDOW words that occurs twice or more.

    Windows are hashed, sorted with their positions and compared with their
    neighbours, so the work is n log n in the text's length. Texts without a
    repeated window, most of them, skip the sort.
    """
    last = f"size({words}) - {REPEAT_WINDOW}"
    window = ", ".join(f"{words}[i + {k}]" for k in range(REPEAT_WINDOW))
    return F.expr(f"CASE WHEN {last} >= 0 THEN transform(sequence(0, {last}), i -> xxhash64({window})) END")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the measurements of a text column, all as long.

    n_words, word_chars: words (runs without ASCII white space) and their code points.
    n_symbols: characters of ``#*$%&|<>``.
    n_lines, n_dup_lines: lines with a word, and those equal to an earlier line.
    n_repeat_words: words inside a three-word window that the text holds twice or more.
    A null or empty text measures 0 throughout. Columns of these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    kept = [c for c in docs.columns if c not in MEASURES]
    words = docs.select(
        *kept,
        F.array_remove(F.split(whole, WHITE_SPACE), "").alias("_words"),
        F.filter(F.split(whole, "\n"), lambda line: line.rlike("[^ \\x09-\\x0D]")).alias("_lines"),
        (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long").alias("n_symbols"))
    windows = words.select(
        *kept, "n_symbols",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words("_words").alias("_windows"))
    placed = windows.withColumn("_sorted", F.expr("""
        CASE WHEN size(array_distinct(_windows)) < size(_windows)
        THEN sort_array(transform(_windows, (w, i) -> struct(w, i))) END"""))
    repeats = placed.withColumn("_repeats", F.expr("""
        sort_array(transform(
            filter(_sorted, (x, k) -> x.w = get(_sorted, k - 1).w OR x.w = get(_sorted, k + 1).w),
            x -> x.i))"""))
    covered = F.expr(f"""
        coalesce(aggregate(_repeats, struct(-{REPEAT_WINDOW} AS last, 0 AS total),
            (a, i) -> struct(i AS last, a.total + least({REPEAT_WINDOW}, i - a.last) AS total),
            a -> a.total), 0)""")
    return repeats.select(*kept, *MEASURES[:-1], covered.cast("long").alias("n_repeat_words"))


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the measurements and ``failed_rules``, whose bit k tells that ``RULES[k]`` fails."""
    bits = [F.when(F.expr(rule.fails), F.lit(1 << k)).otherwise(F.lit(0)).cast("long")
            for k, rule in enumerate(RULES)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(docs, text).withColumn("failed_rules", failed)


def fails_policy(version: str) -> Column:
    """Whether a ledger row fails a rule of the policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(POLICIES[version]))) != 0


def ablation(rows: DataFrame, version: str = "v1") -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that no other rule of the policy rejects.

    Reads only ``failed_rules``; equal bit sets are counted together before the
    rules are told apart, so the second step handles at most 2^rules rows. An
    empty ledger has no rows in the result.
    """
    mask = policy_mask(POLICIES[version])
    failures = rows.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("bits")).count()
    rules = F.explode(F.array(*(
        F.struct(F.lit(name).alias("rule"), F.lit(policy_mask((name,))).cast("long").alias("bit"))
        for name in POLICIES[version])))
    each = failures.select("bits", "count", rules.alias("r")).select("bits", "count", "r.*")
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_failed_alone"))


def quality_verdicts(docs: DataFrame, version: str = "v1") -> DataFrame:
    """Per document: its measurements, failure bits and whether the policy keeps it."""
    return ledger(docs.select("doc_id", "text")).select(
        "doc_id", *MEASURES, "failed_rules",
        fails_policy("basic").alias("base_failed"),
        (~fails_policy("basic") & ~fails_policy(version)).alias("kept"))


def keep_good(docs: DataFrame, version: str = "v1") -> DataFrame:
    """The documents that pass the policy, with their own columns only."""
    judged = ledger(docs.select(F.struct("*").alias("_doc"), F.col("text").alias("_text")), "_text")
    # The row number, always true here, holds the filter above the arrays; below, it would rebuild them for each word.
    rejected = fails_policy(version) & (F.monotonically_increasing_id() >= 0)
    return judged.withColumn("_rejected", rejected).where("NOT _rejected").select("_doc.*")
