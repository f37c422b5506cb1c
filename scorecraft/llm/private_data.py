"""Personal data and credentials in whole texts, found and redacted with built-in Spark functions.

Fixed formats (addresses, network numbers, payment cards, telephone numbers) are always spans.
Generous generators then propose further spans that may overlap; boosted trees judge them by their
format and by what stands before them, and a threshold calibrated on text known to be harmless selects
the ones to add. The trees are compiled into one SQL expression, so texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.llm.repeats import recounted
from scorecraft.session import stored
from scorecraft.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

# Possessive repeats and look-behinds keep every scan linear; they match what the plain forms match.
_NAME = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{_NAME}]))[{_NAME}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"

#: Generators of further candidates: long words with digits in them, and loosely grouped numbers.
GENERATORS = {
    "secret": r"(?<![A-Za-z0-9_])(?=[A-Za-z_]*+[0-9])[A-Za-z0-9_]{12,}+",
    "contact": r"(?<![A-Za-z0-9.+-])[(0-9][0-9().\x20/-]{7,24}[0-9](?![0-9])",
    "address": r"(?i)(?<![a-z0-9._-])[a-z0-9._-]{2,64}+\x20?[(\[]at[)\]]\x20?[a-z0-9-]++(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[a-z0-9-]++)++",
}
TREES, DEPTH = 12, 3
FALSE_ALARMS = 0.001
"""Share of harmless words and numbers that may score above the threshold."""
BEFORE = 16

#: What the trees see of a candidate ``text`` and the characters ``before`` it.
FEATURES = {
    "size": "cast(length(text) as double)",
    "digits": "length(regexp_replace(text, '[^0-9]', '')) / length(text)",
    "changes": r"cast(regexp_count(text, '[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])') as double)",
    "groups": "cast(regexp_count(text, '[0-9]+') as double)",
    "capitals": "length(regexp_replace(text, '[^A-Z]', '')) / length(text)",
    "cue": r"if(before rlike '[=:]\\s*\"?$', 1D, 0D)",
}


BLOCK = 128
SPAN = "struct<start:int,end:int,text:string,before:string>"


def walk(items: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """The rows that ``step(at, item)`` gives, left to right.

    It returns the next ``at``, which is 0 at first, and an array of rows of SQL type ``kind``. Adding to an
    array copies it, so rows are gathered in blocks and a text of any number of matches stays quick.
    """
    none = lambda t: F.coalesce(F.lit(None).cast(f"array<{t}>"), F.array())

    def one(done: Column, x: Column) -> Column:
        at, rows = step(done["at"], x)
        return F.struct(at.cast("int").alias("at"), F.concat(done["rows"], rows).alias("rows"))

    def block(done: Column, xs: Column) -> Column:
        part = F.aggregate(xs, F.struct(done["at"].alias("at"), none(kind).alias("rows")), one)
        # An array of one gives the part a name, so it is computed once.
        return F.transform(F.array(part), lambda p: F.struct(
            p["at"].alias("at"), F.concat(done["blocks"], F.array(p["rows"])).alias("blocks")))[0]

    def all_blocks(xs: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(xs), F.lit(1)), F.lit(BLOCK))
        return F.aggregate(F.transform(starts, lambda i: F.slice(xs, i, F.lit(BLOCK))),
                           F.struct(F.lit(0).alias("at"), none(f"array<{kind}>").alias("blocks")), block, lambda done: F.flatten(done["blocks"]))

    return F.transform(F.array(items), all_blocks)[0]


def matches(text: Column, pattern: str) -> Column:
    """Array of (start, end, text, before) of every match, left to right; code points from 0."""
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    steps = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda m, g: F.struct(m.alias("text"), g.alias("gap")))

    def step(at: Column, x: Column) -> tuple[Column, Column]:
        start = at + F.length(x["gap"])
        end = start + F.length(x["text"])
        return end, F.array(F.struct(start.alias("start"), end.alias("end"), x["text"].alias("text"),
                                     F.right(x["gap"], F.lit(BEFORE)).alias("before")))

    return walk(steps, step, SPAN)


def _valid(kind: str, text: Column) -> Column:
    digits = F.regexp_replace(text, "[^0-9]", "")
    if kind == "ip":
        return text.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def with_base_spans(docs: DataFrame) -> DataFrame:
    """Add one array of valid spans per kind and ``refused``, the matches that failed their check."""
    out = docs
    for kind in KINDS:
        # A sign that every match needs spares most texts the search.
        sign = {"email": "@", "ip": ".", "card": "", "phone": "+"}[kind]
        text = F.when(F.col("text").contains(sign), F.col("text")).otherwise("")
        out = out.withColumn(f"_{kind}", matches(text, PATTERNS[kind]))
    valid = lambda kind: lambda m: _valid(kind, m["text"])
    invalid = lambda kind: lambda m: ~_valid(kind, m["text"])
    refused = F.concat(*(F.filter(f"_{k}", invalid(k)) for k in KINDS))
    out = out.withColumn("_refused", refused)
    for kind in KINDS:
        out = out.withColumn(f"_{kind}", F.filter(f"_{kind}", valid(kind)))
    return out


def _tree_sql(node) -> str:
    """A regression tree of the fitted model as nested IFs over the feature names."""
    if node.getClass().getSimpleName() == "LeafNode":
        return f"{node.prediction()!r}D"
    split = node.split()
    name = list(FEATURES)[split.featureIndex()]
    return f"if(f.{name} <= {split.threshold()!r}D, {_tree_sql(node.leftChild())}, {_tree_sql(node.rightChild())})"


def fit_trees(docs: DataFrame) -> tuple[str, float] | None:
    """Boosted trees as SQL over a feature struct ``f``, and the least score that counts as private.

    Valid spans of all texts are the positive examples, stripped of nothing but never described by the
    signs that define them; refused matches, plain words and short numbers are the harmless ones. Every
    different example counts once. Those with equal features are one weighted row, so the trees fit on a
    small table however many texts there are. Returns None where the texts lack either kind.
    """
    spans = with_base_spans(docs.select("text"))
    plain = lambda c: F.transform(c, lambda m: F.struct(m["text"].alias("text"), m["before"].alias("before")))
    private = F.concat(*(plain(F.col(f"_{k}")) for k in KINDS))
    found = (spans.select(F.explode(F.array(F.struct(F.lit(1.0).alias("label"), private.alias("found")),
                                            F.struct(F.lit(0.0).alias("label"), plain(F.col("_refused")).alias("found")))).alias("x"))
             .select("x.label", F.explode("x.found").alias("m")).select("label", "m.text", "m.before"))
    w = F.col("text")
    words = (docs.select(F.explode(F.split("text", r"[\s=\"]+")).alias("text")).where(F.length(w) > 2).distinct()
             .where(~w.rlike("[@+]|[0-9].*[A-Za-z]|[A-Za-z].*[0-9]|[0-9]{5}|[0-9]\\.[0-9]+\\.[0-9]"))
             .select(F.lit(0.0).alias("label"), "text", F.lit("").alias("before")))
    rows = (found.unionByName(words).distinct().selectExpr("label", *(f"{e} as {n}" for n, e in FEATURES.items()))
            .groupBy("label", *FEATURES).agg(F.count("*").alias("n")).transform(stored))
    counts = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.sum("n").alias("n")).collect()}
    if len(counts) < 2:
        return None
    share = min(1.0, 8 * counts[1.0] / counts[0.0])  # harmless examples weigh at most eight times the private ones
    weighted = rows.withColumn("weight", F.col("n") * F.when(F.col("label") == 1, 1.0).otherwise(share))
    data = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(weighted)
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=11, maxBins=64, weightCol="weight").fit(data.coalesce(2))
    trees = " + ".join(f"{w!r}D * {_tree_sql(t._call_java('rootNode'))}" for w, t in zip(model.treeWeights, model.trees))
    sql = f"1D / (1D + exp(-2D * ({trees})))"
    harmless = rows.where("label = 0").select("n", F.struct(*FEATURES).alias("f")).selectExpr("n", f"{sql} as score")
    highest = harmless.agg(F.percentile("score", 1 - FALSE_ALARMS, F.col("n"))).first()[0]
    return sql, max(0.5, float(highest) + 1e-9)


def find_private(docs: DataFrame) -> DataFrame:
    """``docs`` with a null text as empty and three more columns.

    _base: (kind, start, end) of the fixed formats, by kind and then start. _added: spans that the
    trees chose, none of which touches one of _base or an earlier one. Repeated rows are judged alike.
    """
    model = fit_trees(docs)
    out = with_base_spans(docs.withColumn("text", F.coalesce("text", F.lit(""))))
    span = lambda kind: lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"))
    out = out.withColumn("_base", F.concat(*(F.transform(f"_{k}", span(k)) for k in KINDS)))
    none = F.filter("_base", lambda m: F.lit(False))
    if model is None:
        return out.withColumn("_added", none).drop("_refused", *(f"_{k}" for k in KINDS))
    sql, least = model
    found = []
    for kind, pattern in GENERATORS.items():
        out = out.withColumn(f"_{kind}", matches(F.col("text"), pattern))
        features = ", ".join(f"'{n}', {e}" for n, e in FEATURES.items())
        for name in ("text", "before"):
            features = features.replace(f"({name}", f"(m.{name}")
        chosen = F.expr(f"filter(_{kind}, m -> exists(array(named_struct({features})), f -> {sql} >= {least!r}D))")
        found.append(F.transform(chosen, span(kind)))
    free = F.filter(F.concat(*found), lambda m: ~F.exists("_base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    ordered = F.array_sort(free, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["end"] - a["end"]))
    apart = walk(ordered, lambda at, m: (F.greatest(at, F.when(m["start"] >= at, m["end"])),
                                         F.when(m["start"] >= at, F.array(m)).otherwise(F.slice(F.array(m), 1, 0))),
                 "struct<kind:string,start:int,end:int>")
    return out.withColumn("_added", apart).drop("_refused", *(f"_{k}" for k in (*KINDS, *GENERATORS)))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"])), ",")


def list_private(docs: DataFrame) -> DataFrame:
    """Counts, a digest of the fixed-format spans, and all spans as text, for every row of ``docs``."""
    spans = find_private(docs.select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("_base", lambda m: m["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return spans.select("doc_id", *(count(k) for k in KINDS), F.sha2(_written(F.col("_base")), 256).alias("base_sha256"),
                        _written(F.concat("_base", "_added")).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets and n_chars, if there, counted again.

    A null text becomes empty. Where spans overlap, the first stands for both.
    """
    spans = F.array_sort(F.concat("_base", "_added"), lambda a, b: a["start"] - b["start"])
    end = F.lit(None).cast("string")
    spans = F.concat(F.transform(spans, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), m["kind"].alias("kind"))),
                     F.array(F.struct(F.length("text").alias("start"), F.length("text").alias("end"), end.alias("kind"))))

    def step(at: Column, m: Column) -> tuple[Column, Column]:
        kept = F.substring(F.col("text"), at + 1, m["start"] - at)
        mark = F.coalesce(F.concat(F.lit("["), F.upper(m["kind"]), F.lit("]")), F.lit(""))
        return F.greatest(at, m["end"]), F.when(m["start"] < at, F.slice(F.array(kept), 1, 0)).otherwise(F.array(kept, mark))

    joined = F.array_join(walk(spans, step, "string"), "")
    clean = F.when(F.size(F.concat("_base", "_added")) > 0, joined).otherwise(F.col("text"))
    found = find_private(docs.select("doc_id", "text", F.struct("*").alias("row")))  # other columns may have any name
    return recounted(found.select(*(clean.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns)))


def find_in_documents(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of all documents."""
    return list_private(read_table(spark, base, "documents"))
