"""Secrets in documents: known forms, and strings that look random.

Passwords given by name, access keys and long hexadecimal strings are found by
their form.  Other candidates are judged by the Shannon entropy of a window that
slides over them: one character enters, one leaves, and only their two counts
change.  Everything is a column expression, so rows stay inside Spark's engine.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import whole_text

# Forms of secrets, in the order in which they are listed: pattern, the group whose length counts, its least length.
FORMS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}

# Strings long enough to judge, and the characters they consist of.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
WINDOW = 20

# Character classes, narrowest first, and the bits per character from which a window counts as random.
# NARROW has the characters of the classes before the last, two forms each.
# Twenty random characters have about 3.2 bits if hexadecimal and about 4.1 with all letters and digits.
NARROW = ("[0-9A-F]", "[0-9a-f]", "[0-9A-Z]", "[0-9a-z]")
CLASSES = ((r"^([0-9A-F]+|[0-9a-f]+)$", 3.0), (r"^([0-9A-Z]+|[0-9a-z]+)$", 3.6), (r"^", 3.8))

# Strings that are long but no secrets: numbers, words and compounds, paths of words.
ALLOWED = (
    r"^[0-9+/_=-]+$",
    r"^[A-Za-z+/_=-]+$",
    r"^/?([A-Za-z]+|[0-9]+)([/_=-]+([A-Za-z]+|[0-9]+))+/?$",
)

# Parts of strings that are no secrets whatever stands beside them: UUIDs, and stretches that say they are examples.
CLEARED = (
    r"(?i)(?<![0-9a-z+])(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}(?![0-9a-z+])"
    r"|[0-9a-z+]*?(?:example|placeholder|xxxx)[0-9a-z+]*)"
)

SPAN = "struct<start:bigint,end:bigint,kind:string,value:string>"


def spans(kind: str, least: int) -> Column:
    """The matches of one kind with their places, as an array of SPAN.

    Reads the columns ``<kind>`` (matches), ``<kind>_sized`` (what is measured)
    and ``<kind>_before`` (the pieces between matches): each match starts where
    the pieces and matches before it end.
    """

    def take(state: Column, row: Column) -> Column:
        start = state["at"] + F.length(row[f"{kind}_before"])
        end = start + F.length(row[kind])
        span = F.array(F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), row[kind].alias("value")))
        keep = F.length(row[f"{kind}_sized"]) >= least
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    rows = F.arrays_zip(kind, f"{kind}_sized", f"{kind}_before")
    none = F.array().cast(f"array<{SPAN}>")
    state = F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans"))
    # The piece behind the last match has no match of its own.
    return F.aggregate(F.slice(rows, F.lit(1), F.size(kind)), state, take, lambda s: s["spans"])


def random_stretch(value: Column) -> Column:
    """First and last place of the windows of ``value`` that look random: ``first``, ``last``; ``last`` is 0 without any."""
    widest = CLASSES[-1][1]
    bits = F.lit(widest)
    for pattern, least in reversed(CLASSES[:-1]):
        bits = F.when(value.rlike(pattern), least).otherwise(bits)
    # A window's entropy is log2(WINDOW) less the mean of c * log2(c) over its counts c.
    terms = F.array(*(F.lit(c * math.log2(c) if c else 0.0) for c in range(WINDOW + 1)))
    entering = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    leaving = F.concat(F.array_repeat(F.lit(0), WINDOW), entering)

    # A window has a narrow class of its own if the last character outside that class lies before it.
    # Only windows with letters and digits do: others are numbers or words.
    outside = {f"outside_{i}": [ALPHABET.index(c) + 1 for c in ALPHABET if not re.match(form, c)] for i, form in enumerate(NARROW)}
    present = {"letter": list(range(1, 53)), "digit": list(range(53, 63))}

    def slide(state: Column, pair: Column) -> Column:
        new, old = pair["0"], pair["1"]
        before_old = F.when(old > 0, F.get(state["counts"], old - 1)).otherwise(0)
        before_new = F.get(state["counts"], new - 1) - (new == old).cast("int")
        lost = F.when(old > 0, F.get(terms, before_old - 1) - F.get(terms, before_old)).otherwise(0.0)
        total = state["total"] + lost + F.get(terms, before_new + 1) - F.get(terms, before_new)
        at = state["at"] + 1
        seen = {name: F.when(new.isin(codes), at).otherwise(state[name]) for name, codes in {**outside, **present}.items()}
        begin = at - WINDOW
        own = F.when(F.least(seen["letter"], seen["digit"]) <= begin, widest)
        for i, (_, least) in enumerate(CLASSES[:-1]):
            own = own.when(F.least(seen[f"outside_{2 * i}"], seen[f"outside_{2 * i + 1}"]) <= begin, least)
        entropy = math.log2(WINDOW) - total / WINDOW
        hot = (at >= WINDOW) & (entropy >= F.least(state["bits"], own.otherwise(widest)))
        counts = F.transform(state["counts"], lambda c, i: c + (i == new - 1).cast("int") - (i == old - 1).cast("int"))
        return F.struct(
            counts.alias("counts"),
            total.alias("total"),
            at.alias("at"),
            state["bits"].alias("bits"),
            F.when(hot & (state["last"] == 0), at - WINDOW).otherwise(state["first"]).alias("first"),
            F.when(hot, at).otherwise(state["last"]).alias("last"),
            *(place.alias(name) for name, place in seen.items()),
        )

    start = F.struct(
        F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(0).alias("at"),
        bits.alias("bits"),
        F.lit(0).alias("first"),
        F.lit(0).alias("last"),
        *(F.lit(0).alias(name) for name in (*outside, *present)),
    )
    pairs = F.slice(F.arrays_zip(entering, leaving), F.lit(1), F.length(value))
    return F.aggregate(pairs, start, slide, lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last")))


def allowed(value: Column) -> Column:
    """Whether the allow-list clears a string."""
    verdict = F.lit(False)
    for pattern in ALLOWED:
        verdict = verdict | value.rlike(pattern)
    return verdict


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find secrets in every whole text.

    Returns ``doc_id, known, random``, one row per input row: arrays of ``start,
    end, kind, value`` with places in code points, ``end`` exclusive.  ``known``
    holds the kinds of FORMS, sorted by start and then in their order;
    ``random`` the random stretches of other strings that the allow-list does not clear.
    Null and empty texts have empty arrays.  Ids may be null or repeated; other columns are not read.
    """
    forms = {**FORMS, "entropy": (CANDIDATE, 0, 0), "cleared": (CLEARED, 0, 0)}
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), whole_text(text_col).alias("text"))
    rows = rows.withColumns({kind: F.regexp_extract_all("text", F.lit(pattern), F.lit(0)) for kind, (pattern, _, _) in forms.items()})
    # Only texts with a match are gone through again for the places.
    none = F.array().cast("array<string>")
    again = {}
    for kind, (pattern, group, _) in forms.items():
        some = F.size(kind) > 0
        again[f"{kind}_before"] = F.when(some, F.split("text", pattern, -1)).otherwise(none)
        again[f"{kind}_sized"] = F.when(some, F.regexp_extract_all("text", F.lit(pattern), F.lit(group))).otherwise(none) if group else F.col(kind)
    rows = rows.withColumns(again)
    rows = rows.select("doc_id", *(spans(kind, least).alias(kind) for kind, (_, _, least) in forms.items()))

    order = {kind: i for i, kind in enumerate(FORMS)}
    place = F.create_map(*(F.lit(x) for pair in order.items() for x in pair))

    def earlier(a: Column, b: Column) -> Column:
        by_kind = F.element_at(place, a["kind"]) - F.element_at(place, b["kind"])
        return F.when(a["start"] != b["start"], F.signum(a["start"] - b["start"]).cast("int")).otherwise(by_kind)

    rows = rows.select("doc_id", "entropy", "cleared", F.array_sort(F.concat(*FORMS), earlier).alias("known"))

    def pieces(s: Column) -> Column:
        """What known and cleared spans leave of a candidate."""

        def piece(start: Column, end: Column) -> Column:
            value = F.substring(s["value"], (start - s["start"] + 1).cast("int"), (end - start).cast("int"))
            return F.array(F.struct(start.alias("start"), end.alias("end"), s["kind"].alias("kind"), value.alias("value")))

        def take(state: Column, k: Column) -> Column:
            rest = F.when(k["start"] - state["at"] >= WINDOW, F.concat(state["pieces"], piece(state["at"], k["start"])))
            return F.struct(F.greatest(state["at"], k["end"]).alias("at"), rest.otherwise(state["pieces"]).alias("pieces"))

        def finish(state: Column) -> Column:
            rest = F.when(s["end"] - state["at"] >= WINDOW, F.concat(state["pieces"], piece(state["at"], s["end"])))
            return rest.otherwise(state["pieces"])

        inside = F.filter(F.concat("known", "cleared"), lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
        in_order = F.array_sort(inside, lambda a, b: F.signum(a["start"] - b["start"]).cast("int"))
        start = F.struct(s["start"].alias("at"), F.array().cast(f"array<{SPAN}>").alias("pieces"))
        return F.aggregate(in_order, start, take, finish)

    rows = rows.select("doc_id", "known", F.flatten(F.transform("entropy", pieces)).alias("entropy"))
    rows = rows.select("doc_id", "known", F.filter("entropy", lambda s: ~allowed(s["value"])).alias("entropy"))
    judged = F.transform("entropy", lambda s: F.struct(s.alias("span"), random_stretch(s["value"]).alias("part")))
    rows = rows.select("doc_id", "known", F.filter(judged, lambda x: x["part"]["last"] > 0).alias("judged"))

    def cut(x: Column) -> Column:
        first, last, s = x["part"]["first"], x["part"]["last"], x["span"]
        value = F.substring(s["value"], first + 1, last - first)
        return F.struct((s["start"] + first).alias("start"), (s["start"] + last).alias("end"), s["kind"].alias("kind"), value.alias("value"))

    return rows.select("doc_id", "known", F.transform("judged", cut).alias("random"))


def summarise(found: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the known spans, and all spans as text ``kind:start:end``."""

    def listed(column: str | Column) -> Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    # Known and random spans never overlap, so sorting by place keeps the order of kinds.
    together = F.array_sort(
        F.concat("known", "random"),
        lambda a, b: F.signum(a["start"] - b["start"]).cast("int"),
    )
    return found.select("doc_id", *map(count, FORMS), F.sha2(listed("known"), 256).alias("base_sha256"), listed(together).alias("spans"))
