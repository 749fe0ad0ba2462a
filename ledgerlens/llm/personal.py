"""Personal data: strict patterns, and further spans chosen by boosted trees.

Strict patterns find e-mail and IP addresses, card and phone numbers; what they find
always counts. They miss a number that runs into its neighbour, or a masked ``(at)``.
So high-recall generators propose tighter and looser spans, which may overlap. Boosted
trees score each from its format and its surroundings, and a threshold per kind,
calibrated for precision, selects those to add.

The trees learn from the corpus itself: a proposal is positive if the strict patterns
agree with it, and negative if they don't and it is invalid or glued to its neighbours.
Other proposals, such as a phone number without ``+``, teach nothing, and no feature shows
the ``+`` or ``@``, so they are judged like the marked ones. All features are yes or no, so Spark counts the few combinations that
occur in all documents and the trees are fitted to that small table of counts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.expressions import let

KINDS = ("email", "ip", "card", "phone")
#: A match starts where a run of its first characters starts, which keeps the search linear.
#: Repeated groups never give back what they matched, so a run of any length needs no stack.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSED = {
    "email": r"(?i)(?<![A-Z0-9._%+-])[A-Z0-9._%+-]{1,64}+ ?(?:@|[(\[]at[)\]]) ?[A-Z0-9-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![\p{L}0-9_])[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{2,7}(?![\p{L}0-9_])",
    "phone": r"(?<![\p{L}0-9_])(?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{4}(?![\p{L}0-9_])",
}
FEATURES = ("valid", "separated", "glued before", "glued after", "announced")
ANNOUNCED = r"(?i)(mail|phone|tel|call|mobil|card|visa|credit|server|host|address|\bip\b)[^\n]{0,12}$"
PRECISION = 0.9
TREES = 20


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    odd = F.length(number) % 2
    values = F.transform(F.split(number, ""), lambda c, i: let(
        F.try_to_number(c, F.lit("9")).cast("int"), lambda d: F.when(i % 2 == odd, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d)))
    return F.aggregate(values, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: let(F.regexp_replace(p, "^0+", ""), lambda d: (F.length(d) < 3) | ((F.length(d) == 3) & (d <= "255"))))
    size = lambda d: F.length(d).between(*((14, 19) if kind == "card" else (10, 15)))
    return let(digits(value), lambda d: F.when(size(d), luhn(d) if kind == "card" else F.lit(True)).otherwise(False))


def spans_of(text: Column, kind: str, pattern: str) -> Column:
    """All leftmost, non-overlapping matches as ``start``, ``kind``, ``end`` and ``value``.

    Offsets count code points. They follow from the lengths of the matches and of the
    text between them.
    """

    def place(matches: Column) -> Column:
        step = lambda s, m, gap: let(s["at"] + F.length(gap), lambda start: F.struct(
            (start + F.length(m)).alias("at"),
            F.concat(s["spans"], F.array(F.struct(
                start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (start + F.length(m)).alias("end"), m.alias("value")
            ))).alias("spans"),
        ))
        none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
        pairs = F.arrays_zip(matches.alias("m"), F.slice(F.split(text, pattern, -1), 1, F.size(matches)).alias("g"))
        return F.when(F.size(matches) == 0, none).otherwise(
            F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), lambda s, p: step(s, p["m"], p["g"]), lambda s: s["spans"])
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)


def strict_spans(text: Column) -> Column:
    """The valid matches of the strict patterns, by start, then kind."""

    def of(kind: str) -> Column:
        return F.filter(spans_of(text, kind, STRICT[kind]), lambda s: valid(kind, s["value"]))

    return F.array_sort(F.concat(*(of(kind) for kind in KINDS)))


def proposals(text: Column, strict: Column) -> Column:
    """Proposed spans with their features, and whether a strict span of their kind agrees."""

    def described(kind: str) -> Column:
        def describe(s: Column) -> Column:
            before = F.substring(text, F.greatest(s["start"] - 23, F.lit(1)), F.least(s["start"], F.lit(24)))
            flags = (
                valid(kind, s["value"]), s["value"].rlike(r"[\s().-]"),
                before.rlike(r"[\p{L}0-9._-]$"), F.substring(text, s["end"] + 1, F.lit(1)).rlike(r"[\p{L}0-9_-]"), before.rlike(ANNOUNCED),
            )
            same = F.exists(strict, lambda b: (b["kind"] == s["kind"]) & (b["start"] < s["end"]) & (b["end"] > s["start"]))
            return F.struct(s.alias("span"), F.array(*(F.coalesce(f, F.lit(False)) for f in flags)).alias("flags"), same.alias("agreed"))

        return F.transform(spans_of(text, kind, PROPOSED[kind]), describe)

    return F.concat(*(described(kind) for kind in KINDS))


def searched(documents: DataFrame) -> DataFrame:
    """``documents`` with ``strict`` and ``proposed`` spans; a text without digits or marks has none."""
    text = F.coalesce("text", F.lit(""))
    both = let(strict_spans(text), lambda s: F.struct(s.alias("strict"), proposals(text, s).alias("proposed")))
    return documents.withColumn("personal", F.when(text.rlike(r"(?i)[0-9@]|[(\[]at[)\]]"), both))


def boost(x: np.ndarray, n: np.ndarray, positive: np.ndarray) -> list[tuple]:
    """Trees of depth two for counted 0/1 feature rows, by Newton steps on the logistic loss.

    A tree is (feature, (feature if set, value, value), (feature if not, value, value)).
    """
    trees, margin = [], np.zeros(len(n))
    for _ in range(TREES if len(n) else 0):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = positive - n * p, n * p * (1 - p)

        def split(rows: np.ndarray) -> tuple[float, int]:
            gain = lambda part: slope[part].sum() ** 2 / (curve[part].sum() + 1)
            return max((gain(rows & x[:, f]) + gain(rows & ~x[:, f]), -f) for f in range(x.shape[1]))

        leaf = lambda part: float(0.5 * slope[part].sum() / (curve[part].sum() + 1))
        _, top = max((split(x[:, f])[0] + split(~x[:, f])[0], -f) for f in range(x.shape[1]))
        tree = [-top]
        for rows in (x[:, -top], ~x[:, -top]):
            below = -split(rows)[1]
            tree.append((below, leaf(rows & x[:, below]), leaf(rows & ~x[:, below])))
            margin += np.where(rows, np.where(x[:, below], tree[-1][1], tree[-1][2]), 0)
        trees.append(tuple(tree))
    return trees


def tree_margin(trees: list[tuple], feature) -> object:
    """The trees' sum as a column, ``feature(i)`` being the i-th yes-or-no column."""
    branch = lambda b: F.when(feature(b[0]), b[1]).otherwise(b[2])
    return sum((F.when(feature(f), branch(yes)).otherwise(branch(no)) for f, yes, no in trees), F.lit(0.0))


def learn_selection(documents: DataFrame) -> tuple[list[tuple], list[float]]:
    """Trees over kinds and features, and for each kind the least margin that keeps ``PRECISION``.

    A kind of which the strict patterns find nothing has no such margin, so none of it is selected.
    """
    flag = lambda name: F.get("p.flags", F.lit(FEATURES.index(name)))
    wrong = ~flag("valid") | flag("glued before") | flag("glued after")
    counted = (
        searched(documents.select("text")).where("personal IS NOT NULL").select(F.explode("personal.proposed").alias("p"))
        .where(F.col("p.agreed") | wrong)
        .groupBy(F.col("p.span.kind").alias("kind"), F.col("p.flags").alias("flags"))
        .agg(F.count("*").alias("n"), F.count_if("p.agreed").alias("positive")).orderBy("kind", "flags").collect()
    )
    x = np.array([[r["kind"] == k for k in range(len(KINDS))] + list(r["flags"]) for r in counted], bool).reshape(len(counted), len(KINDS) + len(FEATURES))
    n, positive = (np.array([r[c] for r in counted], float) for c in ("n", "positive"))
    trees = boost(x, n, positive)
    pick = lambda b: np.where(x[:, b[0]], b[1], b[2])
    margin = sum((np.where(x[:, f], pick(yes), pick(no)) for f, yes, no in trees), np.zeros(len(n)))
    least = []
    for kind in range(len(KINDS)):
        cut = float("inf")
        own = x[:, kind] if len(n) else np.zeros(0, bool)
        for value in sorted(set(margin[own]), reverse=True):
            above = own & (margin >= value)
            if positive[above].sum() < PRECISION * n[above].sum():
                break
            cut = float(value)
        least.append(cut - 1e-6)
    return trees, least


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with two arrays of spans added: ``strict`` and ``spans`` (all selected).

    A span has ``start``, ``kind`` (an index into ``KINDS``), ``end`` (exclusive) and
    ``value``, ordered by start, then kind. Spans added to the strict ones overlap none of
    them. A null or empty text has no spans. Columns of those names are replaced.
    """
    trees, least = learn_selection(documents)
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")

    def selected(p: Column) -> Column:
        feature = lambda i: (p["span"]["kind"] == i) if i < len(KINDS) else F.get(p["flags"], F.lit(i - len(KINDS)))
        cut = F.get(F.array(*(F.lit(v) for v in least)), p["span"]["kind"])
        return tree_margin(trees, feature) >= cut

    free = lambda p: ~F.exists(F.col("personal.strict"), lambda b: (b["start"] < p["span"]["end"]) & (b["end"] > p["span"]["start"]))
    added = F.transform(F.filter(F.filter("personal.proposed", free), selected), lambda p: p["span"])
    out = searched(documents.drop("strict", "spans", "personal"))
    return out.withColumns({
        "strict": F.coalesce("personal.strict", none),
        "spans": F.coalesce(F.array_sort(F.array_union("personal.strict", added)), none),
    }).drop("personal")


def described_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans become one."""
    names = F.array(*(F.lit(f"<{k.upper()}>") for k in KINDS))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    step = lambda a, s: F.when(s["start"] < a["at"], F.struct(F.greatest(a["at"], s["end"]).alias("at"), a["done"].alias("done"))).otherwise(
        F.struct(s["end"].alias("at"), F.concat(a["done"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.get(names, s["kind"])).alias("done")))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, step, lambda a: F.concat(a["done"], F.substring(text, a["at"] + 1, F.length(text)))))
