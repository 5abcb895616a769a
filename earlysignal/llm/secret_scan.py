"""Find credentials in documents, with a random forest that removes false positives.

A pattern finds candidates: key blocks, signed tokens, passwords and other long strings with a digit. The forest (Spark MLlib)
judges each by its length, its changes between kinds of characters, how much
of it is made of dictionary words, whether it is part of a path, and the words
around it. It learns from labelled findings; ``example_findings`` makes a set
of them from the public shapes of credentials and of what is mistaken for them.
The fitted trees become one column expression, so a scan needs no shuffle.

Defined cases: null and empty texts have no candidates. Rows repeat as they
come; documents keep all their columns. Findings with a null value or label
are not learned from.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What may be a secret, the first that fits: a whole private key block, a signed token with its three parts, the
#: password in an address, a value of eight characters or more assigned to a password, and at least sixteen letters,
#: digits and joining marks in a row, one of them a digit. Equals signs belong to the last as padding at its end, not
#: where a value follows them.
CANDIDATE = "|".join((
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----[\s\S]*?-----END [A-Z ]*PRIVATE KEY-----",
    r"(?<![A-Za-z0-9_\-])eyJ[A-Za-z0-9_\-]+\.[A-Za-z0-9_\-]+\.[A-Za-z0-9_\-]+",
    r"(?<=:)(?<=://[^\s:/@]{1,40}:)[^\s/@]{4,}+(?=@)",
    r"(?<=[:=\s\"'])(?<=(?i:passw(?:or)?d|pwd|secret)[\"']?\s?[:=]\s?[\"']?)(?=[^\s\"'<>,;]*[0-9])[^\s\"'<>,;]{7,}[^\s\"'<>,;.!?)]",
    r"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z+/_\-]*+[0-9])[A-Za-z0-9+/_\-]{16,}+(?:=++(?![A-Za-z0-9+/_\-]))?+",
))
#: What stands between a name and the value assigned to it.
ASSIGNMENT = r"^[\"']?\s*[:=]\s*[\"']?$"
#: Characters before and after a candidate whose words count as neighbours.
NEAR = 48
#: Share of trees from which a candidate counts as a secret, and what replaces it.
SECRET_FROM, MASK = 0.5, "[secret removed]"
TREES, DEPTH = 24, 6

#: Words that name a credential, and words that name other long strings.
_CREDENTIAL_WORDS = r"(?i)(token|secret|passw(or)?d|pwd|api.?key|access.?key|private.?key|credential|auth|bearer|signature)"
_OTHER_WORDS = r"(?i)(commit|revision|sha-?[0-9]+|md5|checksum|digest|etag|uuid|guid|build|version|isbn|order|invoice|phone|account|card|page|article)"
#: Dictionary of words that people put into names, paths and placeholders.
_DICTIONARY = (
    "(?i)(example|sample|test|demo|dummy|placeholder|changeme|insert|replace|your|here|value|string|token|secret|password|key|api|user|"
    "name|account|service|client|server|config|setting|index|image|photo|file|folder|path|home|page|post|blog|news|article|title|"
    "version|release|build|linux|windows|python|java|script|style|module|package|library|data|table|column|report|order|product|x{4,}|0{4,}|1234)"
)
FEATURES = ("length", "transitions", "distinct", "digits", "dictionary", "in_path", "assigned", "credential_near", "other_near", "prefixed")


def features(value: Column, before: Column, after: Column) -> Column:
    """Struct of FEATURES for a candidate and the text on both sides."""
    size = F.length(value).cast("double")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]+", "a"), "[A-Z]+", "B"), "[0-9]+", "0"), "[^aB0]+", "-")
    flag = lambda c: c.cast("double")
    parts = {
        "length": size,
        "transitions": (F.length(kinds) - 1) / size,
        "distinct": F.size(F.array_distinct(F.split(F.lower(value), ""))) / F.least(size, F.lit(16.0)),
        "digits": F.length(F.regexp_replace(value, "[^0-9]+", "")) / size,
        "dictionary": 1 - F.length(F.regexp_replace(value, _DICTIONARY, "")) / size,
        "in_path": flag(before.rlike(r"(://|[/\\.~])[^\s\"'=]*$") | value.rlike("/.*[/_]") | after.rlike(r"^(/|\.[a-z])")),
        "assigned": flag(before.rlike(r"[:=][^A-Za-z0-9]{0,8}$")),
        "credential_near": flag(before.rlike(_CREDENTIAL_WORDS)),
        "other_near": flag(before.rlike(_OTHER_WORDS)),
        "prefixed": flag(value.rlike(r"^(-----BEGIN|eyJ|AKIA|ASIA|ghp_|gho_|glpat-|xox[abp]-|sk_live_|rk_live_|AIza)")),
    }
    return F.struct(*[parts[name].alias(name) for name in FEATURES])


def example_findings(spark: SparkSession, per_shape: int = 120) -> DataFrame:
    """Labelled findings (value, before, after, label), ``per_shape`` of each known shape. All values are made up."""
    digest = F.sha2(F.concat(F.col("shape"), F.col("id").cast("string")), 512)
    mixed = F.regexp_replace(F.base64(F.unhex(digest)), "[+/=]", "x")
    cut = lambda text, n: F.substring(text, 1, n)
    size = F.element_at(F.array(F.lit(32), F.lit(40), F.lit(64)), (F.col("id") % 3 + 1).cast("int"))
    number = F.translate(digest, "abcdef", "123456")
    name = F.element_at(F.array(*map(F.lit, ("token", "api_key", "SECRET", "password", "access key", "Authorization: Bearer"))), (F.col("id") % 6 + 1).cast("int"))
    word = F.element_at(F.array(*map(F.lit, ("example_user_account_", "your-api-key-here-", "test_module_version_", "sample-blog-post-", "placeholder_value_", "xxxxxxxxxxxxxxxx"))), (F.col("id") % 6 + 1).cast("int"))
    sign = F.element_at(F.array(*map(F.lit, (' = "', ": ", "=", ' | = | "'))), (F.col("id") % 4 + 1).cast("int"))
    shapes = {  # (value, before, after, label)
        "assigned hex": (F.substring(digest, F.lit(1), size), F.concat(F.lit("and with "), name, sign), '" then', 1),
        "assigned upper hex": (F.upper(F.substring(digest, F.lit(1), size)), F.concat(F.lit("AND WITH "), F.upper(name), sign), '"!! THEN', 1),
        "assigned letters": (F.substring(mixed, F.lit(1), F.least(size, F.lit(44))), F.concat(F.lit("set "), name, sign), "' in", 1),
        "cloud key": (F.concat(F.lit("AKIA"), F.upper(cut(mixed, 15)), F.lit("7")), F.lit("we used the "), " for it", 1),
        "hosting token": (F.concat(F.lit("ghp_"), cut(mixed, 35), F.lit("4")), F.lit("cloned it with "), " today", 1),
        "payment key": (F.concat(F.lit("sk_live_"), cut(mixed, 23), F.lit("2")), F.lit("charge by "), ".", 1),
        "key block": (F.concat(F.lit("-----BEGIN PRIVATE KEY-----\n"), mixed, F.lit("/4\n"), F.reverse(mixed), F.lit("\n-----END PRIVATE KEY-----")), F.lit("here it is: "), " thanks", 1),
        "signed token": (F.concat(F.lit("eyJ"), cut(mixed, 20), F.lit(".eyJ"), cut(F.reverse(mixed), 40), F.lit("."), cut(digest, 43)), F.lit("send the header "), " with it", 1),
        "short password": (F.concat(cut(mixed, 7), F.element_at(F.array(*map(F.lit, ("", "secret", "!x", "user"))), (F.col("id") % 4 + 1).cast("int")), cut(number, 2)), F.concat(F.lit("log in, "), F.element_at(F.array(F.lit("password"), F.lit("pwd"), F.lit("secret")), (F.col("id") % 3 + 1).cast("int")), sign), " then", 1),
        "address password": (F.concat(cut(mixed, 9), F.element_at(F.array(F.lit(""), F.lit("data"), F.lit("-key")), (F.col("id") % 3 + 1).cast("int"))), F.lit("connect to postgres://admin:"), "@db.example.org/shop", 1),
        "commit": (cut(digest, 40), F.lit("fixed in commit "), " last week", 0),
        "checksum": (F.substring(digest, F.lit(1), size), F.lit("the file has sha256: "), " and", 0),
        "plain hash": (F.substring(digest, F.lit(1), size), F.lit("it is listed there as "), " among others", 0),
        "number": (cut(number, 16), F.lit("you can pay by "), " or later", 0),
        "assigned number": (cut(number, 18), F.lit("order number: "), " sent", 0),
        "placeholder": (F.concat(word, cut(number, 2)), F.concat(F.lit("write "), name, sign), '" there', 0),
        "name": (F.concat(word, cut(number, 4)), F.lit("see "), " for more", 0),
        "path": (F.concat(F.lit("static/images/"), cut(digest, 20)), F.lit("get https://www.example.org/"), ".png", 0),
    }
    rows = [
        spark.range(per_shape).withColumn("shape", F.lit(shape)).select(value.alias("value"), before.alias("before"), F.lit(after).alias("after"), F.lit(float(label)).alias("label"))
        for shape, (value, before, after, label) in shapes.items()
    ]
    return reduce(DataFrame.unionByName, rows)


@dataclass
class Forest:
    """Trees as nested (feature, threshold, left, right), with the label at the leaves."""

    trees: list

    def score(self, found: Column) -> Column:
        """Share of the trees that call the candidate with these features a secret."""

        def walk(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            name, threshold, left, right = node
            return F.when(found[name] <= threshold, walk(left)).otherwise(walk(right))

        return reduce(lambda a, b: a + b, [walk(t) for t in self.trees]) / F.lit(float(len(self.trees)))


def fit_forest(findings: DataFrame, trees: int = TREES, depth: int = DEPTH) -> Forest:
    """Fit to labelled findings (value, before, after, label 1 for a secret)."""
    rows = findings.dropna(subset=["value", "label"]).select(features(F.col("value"), F.coalesce("before", F.lit("")), F.coalesce("after", F.lit(""))).alias("f"), F.col("label").cast("double").alias("label"))
    table = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows.select("label", "f.*"))
    model = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="sqrt").fit(table)

    def read(node):
        if node.subtreeDepth() == 0:
            return float(node.prediction())
        split = node.split()
        return FEATURES[split.featureIndex()], float(split.threshold()), read(node.leftChild()), read(node.rightChild())

    return Forest([read(tree._java_obj.rootNode()) for tree in model.trees])


def _candidates(text: Column) -> Column:
    """Array of (value, before, after) in text order."""
    values = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    between = F.split(text, CANDIDATE)
    # a long name with a digit is a candidate too, and still names the value assigned to it
    named = lambda i: F.when(between[i].rlike(ASSIGNMENT), F.concat(F.coalesce(F.get(values, i - 1), F.lit("")), between[i])).otherwise(between[i])
    near = F.transform(values, lambda v, i: F.struct(v.alias("value"), F.right(named(i), F.lit(NEAR)).alias("before"), F.left(between[i + 1], F.lit(NEAR)).alias("after")))
    return F.when(text.rlike(CANDIDATE), near)


def findings(docs: DataFrame, forest: Forest, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per candidate: the id, its number in the text, a digest and length of the value, its score and ``is_secret``."""
    found = docs.select(F.col(id_col), F.posexplode(_candidates(F.col(text_col))).alias("place", "c")).select(id_col, "place", "c.value", features(F.col("c.value"), F.col("c.before"), F.col("c.after")).alias("f"))
    scored = found.select(id_col, F.col("place").cast("bigint").alias("place"), F.sha2("value", 256).alias("value_sha256"), F.length("value").cast("bigint").alias("n_chars"), forest.score(F.col("f")).alias("score"))
    return scored.withColumn("is_secret", F.col("score") >= SECRET_FROM)


def remove_secrets(docs: DataFrame, forest: Forest, text_col: str = "text", mask: str = MASK) -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``; all else stays as it is."""
    text = F.col(text_col)
    judged = F.transform(_candidates(text), lambda c: F.struct(c["value"].alias("value"), features(c["value"], c["before"], c["after"]).alias("f")))
    secrets = F.filter(judged, lambda c: forest.score(c["f"]) >= SECRET_FROM)
    clean = F.aggregate(secrets, text, lambda t, c: F.replace(t, c["value"], F.lit(mask)))
    return docs.withColumn(text_col, F.coalesce(clean, text))
