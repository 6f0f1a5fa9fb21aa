"""Document fingerprints that are sensitive to edit distance, in Spark expressions only.

Order MinHash over word sequences: every run of ``WORDS`` words, numbered by its
occurrence in the text, has a hash. The hash range is cut into ``BINS`` equal bins. Each
bin keeps its ``KEPT`` smallest runs, puts them back into text order and hashes the
tuple. Texts that share words in another order therefore differ, unlike with plain
MinHash. The likeness of two fingerprints is the share of bins with equal tuples among
those that are not empty in both.

The hash of a run covers its words and how often they stood before in the text, so a
text that repeats itself differs from a shorter one that does. A position in the low bits of
the hash sorts runs with equal words by occurrence, to number them, and keeps text order.

Defined results: null counts as empty; a text with fewer than ``WORDS`` words is one run;
a text without words has an empty fingerprint, fully like another empty one and unlike
any other; equal texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS = 2
KEPT = 2
BIN_BITS = 5
BINS = 1 << BIN_BITS
#: Low bits of a run's number that hold its position.
_PLACE_BITS = 28
_PLACE = (1 << _PLACE_BITS) - 1
_HASH = ~_PLACE


def order_minhash(text: Column) -> Column:
    """Array of ``BINS`` 32-bit tuple hashes (null where no run fell)."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]+"), lambda w: w != "")

    def number(h: Column, i: Column) -> Column:
        return F.shiftrightunsigned(h, 1).bitwiseAND(F.lit(_HASH)).bitwiseOR(i.cast("long"))

    def told_apart(ordered: Column) -> Column:
        """Runs whose words stood before get a hash of words and occurrence."""

        def opens(r: Column, i: Column) -> Column:
            before = F.get(ordered, i - 1)
            return F.when(before.isNull() | (before.bitwiseAND(F.lit(_HASH)) != r.bitwiseAND(F.lit(_HASH))), i)

        def renamed(starts: Column) -> Column:
            ends = F.concat(F.slice(starts, 2, F.size(starts)), F.array(F.size(ordered)))
            before = F.flatten(F.zip_with(starts, ends, lambda a, b: F.sequence(F.lit(0), b - a - 1)))
            runs = F.zip_with(
                ordered,
                before,
                lambda r, n: F.when(n == 0, r).otherwise(number(F.xxhash64(r.bitwiseAND(F.lit(_HASH)), n), r.bitwiseAND(F.lit(_PLACE)))),
            )
            return F.when(F.size(starts) == F.size(ordered), ordered).otherwise(F.array_sort(runs))

        return _once(F.filter(F.transform(ordered, opens), lambda i: i.isNotNull()), renamed)

    def runs(w: Column) -> Column:
        shifted = [F.slice(w, k + 1, F.size(w)).alias(f"w{k}") for k in range(WORDS)]
        hashed = F.transform(F.arrays_zip(*shifted), lambda x: F.xxhash64(*(x[f"w{k}"] for k in range(WORDS))))
        return F.slice(hashed, 1, F.greatest(F.size(w) - (WORDS - 1), F.least(F.size(w), F.lit(1))))

    def smallest(ordered: Column) -> Column:
        """Runs with fewer than ``KEPT`` runs of their bin before them."""
        ahead = F.concat(F.array_repeat(F.lit(-1).cast("long"), KEPT), ordered)
        pairs = F.arrays_zip(ordered.alias("run"), F.slice(ahead, 1, F.size(ordered)).alias("ahead"))
        kept = F.filter(pairs, lambda x: F.shiftright(x["run"], 63 - BIN_BITS) != F.shiftright(x["ahead"], 63 - BIN_BITS))
        return F.transform(kept, lambda x: x["run"])

    def signature(kept: Column) -> Column:
        def one(b: Column) -> Column:
            own = F.filter(kept, lambda r: F.shiftright(r, 63 - BIN_BITS) == b)
            in_text = F.transform(
                F.array_sort(F.transform(own, lambda r: F.struct(r.bitwiseAND(F.lit(_PLACE)).alias("at"), r.bitwiseAND(F.lit(_HASH)).alias("run")))),
                lambda r: r["run"],
            )
            return F.when(F.size(own) > 0, F.xxhash64(in_text).bitwiseAND(F.lit(0xFFFFFFFF)))

        return F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), one)

    return _once(_once(_once(_once(words, runs), lambda p: F.array_sort(F.transform(p, number))), told_apart), lambda o: _once(smallest(o), signature))


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def likeness(a: Column, b: Column) -> Column:
    """Share of equal tuples among the bins that are not empty in both; 1 if all are."""
    both = F.zip_with(a, b, lambda x, y: F.when(x.isNotNull() | y.isNotNull(), x.eqNullSafe(y)))
    used = F.filter(both, lambda same: same.isNotNull())
    equal = F.size(F.filter(used, lambda same: same))
    return F.when(F.size(used) == 0, F.lit(1.0)).otherwise(equal / F.size(used))


def as_text(signature: Column) -> Column:
    """A fingerprint as hex digits, eight for each bin; dashes for an empty one."""
    digits = F.transform(
        signature, lambda h: F.coalesce(F.lower(F.lpad(F.hex(h), 8, "0")), F.lit("-" * 8))
    )
    return F.array_join(digits, "")
