"""Quality rules judged per document and per host.

A document fails by its own text when it is too short or mostly repeats
itself.  Failures of each rule are then counted by host, too many symbols and
repeated lines included.  A host's failure rate is shrunk towards the rate of
all hosts with a beta prior fitted to them, so a host with few documents needs
strong evidence; documents of a host in the prior's far tail go as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.functions.lineage import cut_lineage
from mostrador.llm import measures

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
DEVIATIONS = 3.0

# What a document can do wrong, as counted by host.
RULES = {
    "words": "base_failed",
    "symbols": "10 * n_symbols > n_words",
    "lines": "10 * n_dup_lines > n_words",
}


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, the counts of each text and ``base_failed``."""
    found = docs.select("doc_id", "source", "text", measures.words(F.col("text")).alias("words"))
    counted = found.select(
        "doc_id",
        "source",
        F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        measures.n_symbols(F.col("text")).alias("n_symbols"),
        measures.n_repeated_lines(F.col("text")).alias("n_dup_lines"),
        measures.n_repeated_words(F.col("words")).alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed)


def _tail(hosts: DataFrame, rule: str) -> Column:
    """Whether a host's failure rate for ``rule`` lies beyond what the hosts' own beta prior explains.

    The prior's mean is the share of all documents that fail; its strength
    follows from how much more the hosts' rates vary than chance explains.  A
    host's rate is shrunk towards the mean, and must exceed the prior's upper
    tail by more than its own uncertainty, which is large for few documents.
    """
    failed, n = F.col(rule), F.col("n")
    sums = hosts.agg((F.sum(failed) / F.sum(n)).alias("mean"), F.sum(n).alias("total"), F.count("*").alias("hosts"), F.sum(n * n).alias("squares"))
    one = lambda column: sums.select(column).scalar()
    m = one("mean")
    chance = m * (1 - m)
    # Between-host variance by moments, the hosts weighted by their documents.
    spread = hosts.agg(F.sum(n * F.pow(failed / n - m, 2))).scalar()
    between = (spread - (one("hosts") - 1) * chance) / F.nullif(one("total") - one("squares") / one("total"), F.lit(0.0))
    strength = F.coalesce(F.least(F.lit(1e6), F.greatest(F.lit(1.0), chance / F.nullif(F.greatest(between, F.lit(0.0)), F.lit(0.0)) - 1)), F.lit(1e6))
    rate = (failed + m * strength) / (n + strength)
    deviation = lambda p, size: F.sqrt(p * (1 - p) / (size + 1))
    return rate - DEVIATIONS * deviation(rate, n + strength) > m + DEVIATIONS * deviation(m, strength)


def host_verdicts(measured: DataFrame) -> DataFrame:
    """(source, failing_rules): the rules that a host's documents break far more often than other hosts' do."""
    counted = [F.count_if(F.expr(broken)).alias(rule) for rule, broken in RULES.items()]
    hosts = cut_lineage(measured.where("source is not null").groupBy("source").agg(F.count("*").alias("n"), *counted))
    broken = F.array_compact(F.array(*[F.when(_tail(hosts, rule), F.lit(rule)) for rule in RULES]))
    return hosts.select("source", broken.alias("failing_rules"))


def apply_host_rules(docs: DataFrame) -> DataFrame:
    """Counts, ``base_failed``, ``failing_rules`` (of the host) and ``kept`` for every document.

    ``docs`` has ``doc_id``, ``text`` and ``source`` (the host).  A document
    stays if it passes by its own text and its host fails no rule.  A null text
    has no words and fails.  A null source is no host: its documents are judged
    by their text alone and have null ``failing_rules``.
    """
    measured = cut_lineage(measure(docs))
    joined = measured.join(host_verdicts(measured), "source", "left")
    kept = ~F.col("base_failed") & (F.coalesce(F.size("failing_rules"), F.lit(0)) == 0)
    return joined.withColumn("kept", kept).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failing_rules"
    )
