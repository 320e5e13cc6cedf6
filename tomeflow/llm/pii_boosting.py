"""Personal data: overlapping candidate spans, judged by boosted trees.

E-mail addresses, network addresses, card and phone numbers in their exact forms are
always found. Personal data also comes in looser forms, so generators with high recall
propose every longer number and everything around an at-sign. Gradient-boosted trees
judge these candidates by their format and the words before them. They learn from the
labelled formats below, filled with drawn digits and names, and the score from which a
candidate is redacted is calibrated on examples that were left out of training. So what
counts as personal doesn't depend on which forms are common in the documents.

The fitted trees become one SQL expression that is evaluated inside each document's
array of candidates. So scanning and redacting read every text once and shuffle nothing.
"""

from __future__ import annotations

import random
import re

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

#: Exact forms. Possessive repeats never turn back, which keeps long runs of digits or letters linear.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Looser forms that candidates come from.
GENERATORS = {
    "number": r"(?<![0-9A-Za-z])[(+]?[0-9](?:[\x20()./-]{0,3}[0-9]){6,}+",
    "groups": r"(?<![0-9])[0-9]{2,4}[\x20./-][0-9]{2,4}[\x20./-][0-9]{2,4}(?![0-9])",
    "at": r"(?<![^\s(\[])[^\s@(\[]++(?:@|\x20?[(\[](?i:at)[)\]]\x20?)[^\s@(\[]++(?:\x20?[(\[](?i:dot)[)\]]\x20?[^\s@(\[]++)*+",
}
CONTEXT = 24
CONTEXT_WORDS = r"(?i)(tel|phone|call|mobile|fax|mail|contact|write|card|visa|account|address|host)[^A-Za-z0-9]*$"
FEATURES = ["digits", "letters", "spaces", "dots", "hyphens", "slashes", "brackets", "plus", "at", "longest", "checksum", "trunk", "domain", "announced", "glued"]
#: Labelled formats: # is a digit, NAME and HOST are words. These are personal wherever they stand.
PERSONAL = [
    "(###) ###-####", "(###) ### ####", "(###)###-####", "###-###-####", "###.###.####", "### ### ####", "1-###-###-####", "1 (###) ###-####",
    "0## #######", "0### ######", "0###/######", "0##-########", "0# ## ## ## ##", "(0##) #######", "00## ## #######", "00## ### ######", "###-##-####",
    "NAME [at] HOST.org", "NAME(at)HOST.com", "NAME.NAME [at] HOST.co.uk", "NAME## (at) HOST.net", "NAME [at] HOST [dot] org", "NAME(at)HOST(dot)com", "NAME@HOSTé.fr", "NAME@HOST[dot]com",
]
#: Personal only where the words before announce contact data.
ANNOUNCED = ["###-####", "### ####", "#######", "########", "##########", "###########"]
#: Dates, amounts, versions, article numbers and the like.
OTHER = [
    "20##-0#-1#", "19##-1#-2#", "1#.0#.20##", "0#.1#.19##", "0#/1#/20##", "1#/2#/20##", "20##-0#-1# 1#", "0#.0#.20## - 1#.0#.20##", "19##-20##", "20##/20##", "19## 19## 20##",
    "# ### ###", "## ### ###", "### ### ###", "# ### ### ###", "## ### ### ###", "#.###.###", "###.###.###", "#######.##", "##.##.##", "##.##.####", "3##.##.##.#", "###.###.###.###",
    "978-#-##-######-#", "978##########", "#####-####", "#####-#####", "######-######", "#######-#######", "####-####-####", "####-####-####-####", "#### #### #### ####",
    "############", "##############", "################", "####################", "NAME [at] HOST", "NAME [at] HOST.", "NAME@HOST", "NAME@#.##", "NAME@#.#.#", "##@##", "#@#.##",
]
#: Examples of each format, half of them announced.
EXAMPLES = 40
#: Share of redacted candidates that must be right among the calibration examples.
PRECISION = 0.98


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _valid(kind: str, text: Column) -> Column:
    """The rules beyond the form: number ranges, lengths and the card checksum."""
    if kind == "ip":
        short = lambda part: F.regexp_replace(part, "^0+(?=.)", "")
        return F.forall(F.split(text, r"\."), lambda p: (F.length(short(p)) <= 3) & (F.lpad(short(p), 3, "0") <= "255"))
    if kind == "card":
        return F.length(_digits(text)).between(16, 19) & F.call_function("luhn_check", _digits(text))
    if kind == "phone":
        return F.length(_digits(text)).between(8, 15)
    return F.lit(True)


def _spans(kind: str, form: str, text: Column, matches: Column) -> Column:
    """Array of ``struct(kind, start, end, found)`` for the valid ones of all ``matches`` of ``form``.

    The lengths of the pieces between the matches give their places, in code points.
    """
    pairs = F.zip_with(matches, F.slice(F.split(text, form, -1), F.lit(1), F.size(matches)), lambda m, gap: F.struct(m.alias("found"), F.length(gap).alias("gap")))
    none = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,found:string>>)")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.length(pair["found"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.when(_valid(kind, pair["found"]), F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    folded = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])
    return F.when(F.size(matches) > 0, folded).otherwise(none)


def _with_spans(docs: DataFrame, forms: dict[str, str], column: str) -> DataFrame:
    """Add ``column``: the spans of all ``forms``, by form, then start."""
    text = F.col("_text")
    found = docs.select("*", *[F.regexp_extract_all(text, F.lit(form), F.lit(0)).alias(f"_{kind}") for kind, form in forms.items()])
    return found.withColumn(column, F.concat(*[_spans(kind, form, text, F.col(f"_{kind}")) for kind, form in forms.items()])).drop(*[f"_{k}" for k in forms])


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (span["start"] < o["end"]) & (o["start"] < span["end"]))


def _features(span: Column) -> Column:
    """Format and context of a candidate as an array of doubles, in the order of ``FEATURES``."""
    found = span["found"]
    count = lambda chars: F.length(F.regexp_replace(found, f"[^{chars}]", ""))
    start = span["start"]
    before = F.substring(F.col("_text"), F.greatest(start - CONTEXT + 1, F.lit(1)), F.least(start, F.lit(CONTEXT)))
    after = F.substring(F.col("_text"), span["end"] + 1, F.lit(1))
    values = [count("0-9"), count("A-Za-z"), count(r"\x20"), count("."), count("-"), count("/"), count(r"()\[\]"), count("+"), count("@"),
              F.array_max(F.transform(F.split(found, "[^0-9]+"), F.length)), F.call_function("luhn_check", _digits(found)),
              found.rlike("^[(]?0"), found.rlike(r"(?i)(\.|[(\[]dot[)\]]\x20?)\p{L}{2,}\P{L}*$"), before.rlike(CONTEXT_WORDS), after.rlike("[A-Za-z0-9_]")]
    return F.array(*[F.coalesce(v.cast("double"), F.lit(0.0)) for v in values])


def _spotted(docs: DataFrame) -> DataFrame:
    """Add ``_text`` (never null), exact spans ``_base`` and other candidates ``_more`` with their features."""
    spotted = _with_spans(docs.withColumn("_text", F.coalesce("text", F.lit(""))), FORMS, "_base")
    spotted = _with_spans(spotted, GENERATORS, "_more")
    return spotted.withColumn("_more", F.transform("_more", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), _features(s).alias("x"))))


def tree_expression(tree: str, features: Column) -> Column:
    """The prediction of a regression tree, given as printed by ``toDebugString``."""
    lines = [line.strip() for line in tree.splitlines() if re.match(r"\s*(If|Else|Predict)", line)]

    def read() -> Column:
        line = lines.pop(0)
        if line.startswith("Predict"):
            return F.lit(float(line.split(":")[1]))
        at, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        low = read()
        lines.pop(0)
        return F.when(features[int(at)] <= float(limit), low).otherwise(read())

    return read()


def labelled_examples(seed: int = 8) -> list[tuple[str, float, bool]]:
    """Short texts that hold one span each, whether it is personal (1 or 0), and whether it is kept for calibration."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdefghijklmnoprstuvwz") for _ in range(draw.randrange(3, 10)))
    fill = lambda m: word() if len(m[0]) > 1 else draw.choice("0123456789" if m.start() else "123456789")
    rows = []
    for form in PERSONAL + ANNOUNCED + OTHER:
        for i in range(EXAMPLES):
            announced = i % 2 == 1
            before = draw.choice(["phone", "call", "contact:", "mail", "tel."]) if announced else word()
            personal = form in PERSONAL or announced and form in ANNOUNCED
            rows.append((f"{before} {re.sub('#|NAME|HOST', fill, form)} {word()}", float(personal), i % 10 < 2))
    return rows


def fit_judge(docs: DataFrame, trees: int = 20, depth: int = 5) -> dict:
    """Trees and threshold learned from the labelled formats, in the session of ``docs``."""
    examples = docs.sparkSession.createDataFrame(labelled_examples(), "text string, label double, calibrates boolean").coalesce(1)
    rows = _spotted(examples).select(F.explode("_more").alias("c"), "_base", "label", "calibrates").filter(~_overlaps(F.col("c"), F.col("_base"))).select(
        F.col("c.x").alias("x"), "label", "calibrates").checkpoint()
    train = rows.filter("not calibrates").select(array_to_vector("x").alias("features"), "label")
    model = GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=64, seed=8).fit(train)
    judged = model.transform(rows.filter("calibrates").withColumn("features", array_to_vector("x")))
    steps = judged.groupBy(F.floor(vector_to_array("probability")[1] * 100).alias("step")).agg(F.sum("label").alias("right"), F.count(F.lit(1)).alias("n")).collect()
    right = n = 0
    threshold = 1.0
    for step in sorted(steps, key=lambda r: -r["step"]):
        right, n = right + step["right"], n + step["n"]
        if right >= PRECISION * n:
            threshold = step["step"] / 100
    return {"trees": [t.toDebugString for t in model.trees], "weights": list(model.treeWeights), "threshold": max(threshold, 0.5)}


def find_personal_data(docs: DataFrame, judge: dict) -> DataFrame:
    """Add ``base_spans`` and ``spans`` to ``docs``: arrays of ``struct(kind, start, end)``.

    ``base_spans`` are the exact forms, by kind, then start; ``spans`` also has accepted
    candidates that no exact form covers, each with the other candidates that it overlaps. Places are code points of the whole text, ends
    exclusive. A null text has no spans; repeated rows are scanned each.
    """
    found = _spotted(docs.drop("base_spans", "spans"))
    plain = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    more = F.filter("_more", lambda c: ~_overlaps(c, F.col("_base")))
    if judge["trees"]:
        def accepted(c: Column) -> Column:
            raw = sum((F.lit(float(w)) * tree_expression(t, c["x"]) for t, w in zip(judge["trees"], judge["weights"])), F.lit(0.0))
            return 1 / (1 + F.exp(-2 * raw)) >= judge["threshold"]
        more = F.filter(more, accepted)
    else:
        more = F.filter(more, lambda c: F.lit(False))
    def whole(c: Column) -> Column:
        """A candidate with all that it overlaps, so that no part of a longer number stays readable."""
        near = F.filter("_more", lambda o: ~_overlaps(o, F.col("_base")) & (c["start"] < o["end"]) & (o["start"] < c["end"]))
        return F.struct(c["kind"].alias("kind"), F.array_min(F.transform(near, lambda o: o["start"])).alias("start"), F.array_max(F.transform(near, lambda o: o["end"])).alias("end"))

    more = F.array_distinct(F.transform(more, whole))
    return found.select(*[found[c] for c in docs.columns if c not in ("base_spans", "spans")],
                        F.transform("_base", plain).alias("base_spans"), F.concat(F.transform("_base", plain), F.transform(more, plain)).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans become one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def cut(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        parts = F.concat(state["parts"], F.array(gap, F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">"))))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(s["start"] >= state["at"], parts).otherwise(state["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))
    joined = F.aggregate(ordered, start, cut, lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, joined).otherwise(text)


def documents_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the exact forms and all spans as text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit_judge(docs))
    named = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    # Added spans follow the exact ones.
    return found.select("doc_id", *[count(kind) for kind in FORMS], F.sha2(named("base_spans"), 256).alias("base_sha256"), named("spans").alias("spans"))
