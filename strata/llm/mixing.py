"""Mixing a corpus to target weights when documents belong to several domains at once.

A classifier learnt from labelled documents says which share of a text's words
speaks for which domain.  Every document then gets a rate, how often it should be
read, such that the expected tokens of each domain match its target.  The rates
solve a least-squares problem by projected gradient steps: a step needs only one
sum per domain over all documents, so the driver never holds more than those.
"""

from __future__ import annotations

import logging
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import stage, whole_text

log = logging.getLogger(__name__)

WHITE_SPACE = r"\s+"

# A word speaks for a domain only if the examples hold it so often.
LEAST_USES = 10
# Words that every task may hold in memory, about 100 bytes each; more are joined by shuffle.
BROADCAST_WORDS = 1_000_000


def total(columns: list[Column]) -> Column:
    return reduce(add, columns)


def speaking_words(labelled: DataFrame, domains: list[str]) -> DataFrame:
    """All but the rarest words of ``labelled`` (``text, domain``) that speak clearly for one domain.

    Returns ``word`` and ``share_<i>``: how much it speaks for each domain, with equal weight to all domains.
    """
    words = labelled.select("domain", F.explode(F.split("text", WHITE_SPACE)).alias("word")).where("word <> ''")
    counts = words.groupBy("word").agg(F.count("*").alias("n"), *(F.count_if(F.col("domain") == d).alias(f"n_{i}") for i, d in enumerate(domains)))
    sizes = words.groupBy("domain").count().collect()
    size = {row["domain"]: row["count"] for row in sizes}
    rates = [(F.col(f"n_{i}") + 0.01) / (size.get(d, 0) + 1) for i, d in enumerate(domains)]
    shares = counts.select("word", "n", *((rate / total(rates)).alias(f"share_{i}") for i, rate in enumerate(rates)))
    clearest = F.greatest(*(f"share_{i}" for i in range(len(domains)))) if len(domains) > 1 else F.lit(1.0)
    return shares.where((clearest >= 0.8) & (F.col("n") >= LEAST_USES)).drop("n")


def memberships(docs: DataFrame, words: DataFrame, domains: list[str]) -> DataFrame:
    """Tokens of each document (``doc_id, text``) and the share of each domain in it: ``tokens, share_<i>``.

    Texts without any speaking word belong to all domains alike.
    """
    shares = [f"share_{i}" for i in range(len(domains))]
    tokens = docs.select("doc_id", F.explode(F.split("text", WHITE_SPACE)).alias("word"))
    if words.count() <= BROADCAST_WORDS:
        # Then a text's words meet in its own task before the shuffle.
        words = F.broadcast(words)
    sums = tokens.join(words, "word", "left").groupBy("doc_id").agg(
        F.count_if(F.col("word") != "").alias("tokens"), *(F.sum(s).alias(s) for s in shares)
    )
    known = total([F.coalesce(F.col(s), F.lit(0.0)) for s in shares])
    return sums.select("doc_id", "tokens", *(F.when(known > 0, F.col(s) / known).otherwise(1 / len(domains)).alias(s) for s in shares))


def mix(
    docs: DataFrame,
    labelled: DataFrame,
    targets: dict[str, float],
    tokens: int | None = None,
    least_rate: float = 1.0,
    most_rate: float = 8.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    examples: int = 20_000,
    steps: int = 50,
    tolerance: float = 1e-3,
    seed: int = 0,
) -> DataFrame:
    """Give every document the rate at which a mixture with the ``targets`` reads it.

    ``labelled`` has ``doc_id, domain`` for some documents, of which up to about
    ``examples`` are learnt from, chosen by a hash of their id.  ``targets`` are
    the weights of the domains; ``tokens`` is the size of the mixture, by default
    the smallest for which no domain has to give any up.  No rate falls below
    ``least_rate``; 0 lets a mixture leave documents out.  None rises above
    ``most_rate``, since texts read more often than that teach little.  Targets
    that the corpus cannot meet within these bounds are logged with what they reach.

    Returns ``doc_id, tokens, domains, rate, copies``: the shares of the domains,
    and the rate rounded up or down by a hash of the id so that it holds on average.
    Null and empty texts have no tokens and their rate is that of an even
    membership.  Rows of one id are one document; so are all rows without id.
    Domains that no text belongs to cannot be filled and are left out of the fit.
    """
    domains = sorted(targets)
    weight = sum(targets.values())
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), whole_text(text_col).alias("text"))
    labelled = labelled.where(F.col("doc_id").isNotNull() & F.col("domain").isin(domains)).groupBy("doc_id").agg(F.min("domain").alias("domain"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) / 1_000_000
    chosen = labelled.where(draw < examples / max(1, labelled.count()))
    words = stage(speaking_words(docs.join(chosen, "doc_id"), domains), "speaking-words")
    rows = stage(memberships(docs, words, domains), "memberships")

    shares = [F.col(f"share_{i}") for i in range(len(domains))]

    def sums(rate: Column) -> list[float]:
        found = rows.agg(*(F.coalesce(F.sum(F.col("tokens") * rate * s), F.lit(0.0)).alias(f"sum_{i}") for i, s in enumerate(shares))).first()
        return list(found)

    there = sums(F.lit(1.0))
    wanted = [targets[d] / weight for d in domains]
    size = tokens or max((n / w for n, w in zip(there, wanted, strict=True) if w > 0), default=0.0)
    goal = [size * w for w in wanted]
    # A rate follows from its document's shares and the steps so far, so rates need no table of their own.
    taken: list[list[float]] = []

    def rate() -> Column:
        start = F.lit(max(1.0, least_rate))
        if not taken:
            return start
        steps = F.array(*(F.array(*map(F.lit, step)) for step in taken))
        bounded = lambda r: F.least(F.lit(float(most_rate)), F.greatest(F.lit(float(least_rate)), r))
        return F.aggregate(steps, start, lambda r, step: bounded(r - total([s * step[i] for i, s in enumerate(shares)])))

    def met(now: list[float]) -> list[bool]:
        return [abs(n - g) <= tolerance * max(g, 1.0) for n, g in zip(now, goal, strict=True)]

    now = sums(rate())
    for _ in range(steps):
        if all(done or t == 0 for done, t in zip(met(now), there, strict=True)):
            break
        taken.append([(n - g) / t if t > 0 else 0.0 for n, g, t in zip(now, goal, there, strict=True)])
        before, now = now, sums(rate())
        if all(abs(n - b) <= tolerance / 100 * max(g, 1.0) for n, b, g in zip(now, before, goal, strict=True)):
            break
    for domain, done, n, g in zip(domains, met(now), now, goal, strict=True):
        if not done:
            log.warning("domain %s has %.0f of the %.0f tokens of its target", domain, n, g)

    fraction = F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(1 << 20)) / (1 << 20)
    rated = rows.select("doc_id", "tokens", F.create_map(*(x for d, s in zip(domains, shares, strict=True) for x in (F.lit(d), s))).alias("domains"), rate().alias("rate"))
    return rated.withColumn("copies", F.floor("rate") + (fraction < F.col("rate") - F.floor("rate")).cast("long"))


def repeat(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Repeat each row of ``docs`` as often as ``mixed`` says; rows without id stay once."""
    copies = mixed.where("doc_id is not null").select(F.col("doc_id").alias("id"), "copies")
    # In a column of their own, the rows may have any column names.
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.struct(*docs.columns).alias("row"))
    times = F.coalesce("copies", F.lit(1).cast("long"))
    again = rows.join(copies, "id", "left").where(times > 0).select("row", F.explode(F.sequence(F.lit(1).cast("long"), times)))
    return again.select("row.*")
