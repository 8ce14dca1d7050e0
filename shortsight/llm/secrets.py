"""Secrets in documents: wide candidate search, then a random forest that drops false alarms.

A candidate is any value that is assigned to a name with a word such as "password" or "key" in
it, the password in a URL, any run of key-like characters with a digit, and any that begins like
a known kind of key. Most are harmless: checksums, card or order numbers, file names. The forest
judges each by its length, the transitions between kinds of characters, the share of it that
dictionary words cover, where its document comes from and the words beside it. It is trained from
labelled findings; ``example_findings`` makes a set from common formats for users who have none
of their own. All steps are DataFrame operations.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortsight.llm.common import read_table, store

_SECRET_WORDS = r"(?i)(key|token|secret|passw|pwd|auth|bearer|credential|private)"
_KEY_PREFIXES = (r"(?:(?:AKIA|ASIA)[A-Z2-7]{16}|(?:gh[oprsu]_|github_pat_|glpat-|[rs]k_(?:live|test)_|sk-|"
                 r"xox[a-z]-|AIza|hf_|npm_)[A-Za-z0-9_-]{12})")
_ASSIGNS = r"[=:][=:>]{0,2}\s{0,20}[\"'`]?"
#: What is assigned to a name with a secret word. In quotes it reaches to the closing quote, else to
#: white space, without the punctuation of the sentence around it. The first two conditions are
#: implied by the third and rule out most places quickly.
_ASSIGNED = (rf"(?<=[=:>\s\"'`])(?<={_ASSIGNS})(?<={_SECRET_WORDS}[\w.-]{{0,30}}[\"'`\]\\]{{0,3}}\s{{0,20}}{_ASSIGNS})"
             r"(?:(?<=\")[^\n]+?(?<!\\)(?=\")|(?<=')[^\n]+?(?<!\\)(?=')|(?<=`)[^\n]+?(?=`)|"
             r"(?![=:>\"'`])(?:(?i:bearer|basic) +)?(?:\S*[^\s.,;)\]}\"'`]|\S+))")
#: A URL up to the password in it.
_URL_USER = r"://[^\s:/@]{0,60}:"
CANDIDATE = (rf"(?<=:)(?<={_URL_USER})[^\s/@]+(?=@)|{_ASSIGNED}|(?:(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]{{0,200}}[0-9])|"
             rf"(?<![A-Za-z0-9])(?={_KEY_PREFIXES}))[A-Za-z0-9+/_-]{{12,}}+={{0,2}}")
CONTEXT_CHARS = 40
MASK = "[secret]"
#: Public vocabulary whose longer tokens serve as dictionary; about 50,000 lines.
WORDS_FILE = "byte_bpe_50k.tiktoken"
TRAINING_FINDINGS = 6000

_PASSWORD_WORDS = r"(?i)(passw|pwd|secret)"
#: Values that stand for a secret or speak of one.
_STAND_INS = (r"(?i)^([<\[{$%(].*|[*.x_-]+|none|null|nil|true|false|str|string|text|bytes|int|any|optional|required|"
              r"self\..*|os\..*|getenv.*|your.*|[a-z_.]+\(.*|the|an?|and|or|is|are|it|its|to|for|of|in|on|if|"
              r"must|should|please|see|this|that|no|not|yes|we|you|der|die|das|le|la|les|el|los|de)$")
_HARMLESS_WORDS = (r"(?i)(sha|md5|hash|checksum|commit|digest|revision|uuid|order|invoice|card|"
                   r"phone|isbn|account|version|build|image|file|page|example|session)")
_TEST_PATHS = r"(?i)(test|example|sample|doc|fixture|mock)"

FEATURES = ["size", "runs", "digit_turns", "case_turns", "digits", "capitals", "symbols",
            "hex_only", "distinct", "covered", "assigned", "quoted", "secret_word",
            "harmless_word", "test_path", "password_word", "key_prefix", "stand_in", "ascii", "in_url"]
#: Secrets from this length on are masked inside longer words too.
LONG_SECRET = 12


def dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Words of four or more letters among the tokens of a rank file, lower-cased."""
    token = F.lower(F.trim(F.try_to_binary(F.split("value", " ")[0], F.lit("base64")).cast("string")))
    return spark.read.text(f"file://{path}").select(token.alias("word")).where(
        F.col("word").rlike("^[a-z]{4,}$")).distinct()


def candidates(documents: DataFrame) -> DataFrame:
    """Every candidate of every text: doc_id, path, nth (place among the text's candidates),
    candidate, before and after."""
    pattern = F.lit(CANDIDATE)
    cut = documents.where(F.col("text").rlike(CANDIDATE)).select(
        "doc_id", "path", F.regexp_extract_all("text", pattern, F.lit(0)).alias("found"),
        F.split("text", CANDIDATE).alias("between"))
    # A name that is itself a candidate belongs to the context of the value behind it.
    beside = F.transform(F.col("found"), lambda candidate, i: F.struct(
        candidate.alias("candidate"),
        F.right(F.concat(F.coalesce(F.get("found", i - 1), F.lit("")), F.get("between", i)),
                F.lit(CONTEXT_CHARS)).alias("before"),
        F.left(F.get("between", i + 1), F.lit(CONTEXT_CHARS)).alias("after")))
    return cut.select("doc_id", "path", F.posexplode(beside).alias("nth", "c")).select(
        "doc_id", "path", "nth", "c.*")


def with_features(findings: DataFrame, words: DataFrame) -> DataFrame:
    """``findings`` (path, candidate, before, after and others) with the forest's inputs."""
    text, count = F.col("candidate"), F.regexp_count
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(
        text, "[^A-Za-z0-9]", "-"), "[0-9]", "9"), "[A-Z]", "A"), "[a-z]", "a")
    size = F.length(text)
    # The line of the candidate; a line break right behind = or : doesn't end it.
    near = F.substring_index(F.regexp_replace("before", r"([=:]>?)\s+([\"'`]?)$", "$1$2"), "\n", -1)

    def flag(column: Column, pattern: str) -> Column:
        return F.coalesce(column.rlike(pattern), F.lit(False)).cast("double")

    parts = findings.select("candidate").distinct().withColumn(
        "word", F.explode(F.regexp_extract_all(F.regexp_replace("candidate", "([a-z])([A-Z])", "$1 $2"),
                                               F.lit("[A-Za-z]{4,}"), F.lit(0))))
    covered = parts.withColumn("word", F.lower("word")).join(words, "word").groupBy("candidate").agg(
        F.sum(F.length("word")).alias("_covered"))
    return findings.join(covered, "candidate", "left").withColumn("_kinds", kinds).withColumns({
        "size": size.cast("double"),
        "runs": F.length(F.regexp_replace("_kinds", r"(.)\1+", "$1")) / size,
        "digit_turns": (count("_kinds", F.lit("[aA]9")) + count("_kinds", F.lit("9[aA]"))) / size,
        "case_turns": (count("_kinds", F.lit("aA")) + count("_kinds", F.lit("Aa"))) / size,
        "digits": count("_kinds", F.lit("9")) / size,
        "capitals": count("_kinds", F.lit("A")) / size,
        "symbols": count("_kinds", F.lit("-")) / size,
        "hex_only": flag(text, "^([0-9a-f]+|[0-9A-F]+)$"),
        "distinct": F.size(F.array_distinct(F.split(text, ""))) / size,
        "covered": F.coalesce(F.col("_covered"), F.lit(0)) / size,
        "assigned": flag(near, r"[=:]>?\s*[\"'`]?$"),
        "quoted": flag(near, "[\"']$"),
        "secret_word": flag(near, _SECRET_WORDS),
        "harmless_word": flag(near, _HARMLESS_WORDS),
        "test_path": flag(F.col("path"), _TEST_PATHS),
        "password_word": flag(near, _PASSWORD_WORDS),
        "key_prefix": flag(text, f"(?<![A-Za-z0-9]){_KEY_PREFIXES}"),
        "stand_in": flag(text, _STAND_INS),
        "ascii": count(text, F.lit("[ -~]")) / size,
        "in_url": flag(near, f"{_URL_USER}$"),
    }).drop("_kinds", "_covered")


def example_findings(spark: SparkSession, n: int = TRAINING_FINDINGS) -> DataFrame:
    """Made-up labelled findings in common formats: path, candidate, before, after, secret.

    Values are cut from digests of the row number, so every call gives the same rows.
    """
    hexed = F.sha2(F.concat(F.lit("finding "), F.col("id")), 256)
    mixed = F.regexp_replace(F.base64(F.unhex(F.concat(hexed, F.md5(hexed)))), "[+/=]", "x")
    digits = F.regexp_replace(F.translate(hexed, "abcdef", "012345"), "^0", "4")

    def pick(column: Column, *choices: str) -> Column:
        return F.element_at(F.array(*map(F.lit, choices)), (F.pmod(column, F.lit(len(choices))) + 1
                                                            ).cast("int"))

    which = F.xxhash64("id")
    name = pick(which, "token = \"", "api_key=", "secret: ", "password=", "auth_token: '", "PASSWORD = \"",
                "access key ", "client_secret=", "passwd:", "private key: ")
    plain = pick(which, "the ", "see ", "with ", "in ", "", "of them, ", "und ", "de la ")
    other = pick(which, "commit ", "sha256: ", "checksum=", "md5 = \"", "revision ", "digest: ", "hash=",
                 "uuid: ", "image/", "build ", "session id ")
    number = pick(which, "card ", "order no. ", "", "phone ", "the ", "invoice ", "account ", "and ")
    word = pick(which, "report", "summary", "chapter", "release", "version", "document", "article",
                "thousand", "question", "another")
    assigned = pick(which, "password=", "PASSWORD: \"", "passwd = '", "pwd=", "db_password: ", "my password : ",
                    "client_secret=\"", "user.password = ", "\"password\": \"", "secret=")
    talk = pick(which, "the key: ", "a token: ", "key: ", "private: ", "Key = ", "author: ", "keywords: ", "tokens: ")
    short_word = pick(F.xxhash64("id", F.lit(3)), "dragon", "sunshine", "monkey", "letmein", "princess", "master",
                      "qwerty", "shadow", "welcome", "football")
    prose = pick(F.xxhash64("id", F.lit(4)), "patience", "be", "work", "Paris", "time", "Smith", "people", "good",
                 "long", "Wasser", "ici")
    stand_in = pick(F.xxhash64("id", F.lit(5)), "<password>", "${PASSWORD}", "None", "null", "********", "string",
                    "os.environ[", "must", "the", "your-password", "{{", "getpass()", "is", "a")
    url = pick(F.xxhash64("id", F.lit(6)), "postgres://admin:", "https://ci-bot:", "redis://:", "mysql://root:",
               "amqp://guest:", "ftp://anna:")
    letters = F.translate(F.regexp_replace(mixed, "[018]", "q"), "2345679", "hkmprtw")
    kinds = [  # (words before, value, is a secret)
        (assigned, F.concat(short_word, F.left(digits, F.lit(1))), True),
        (assigned, F.concat(F.initcap(short_word), F.left(digits, F.lit(3))), True),
        (assigned, short_word, True),
        (assigned, F.concat_ws(" ", short_word, word, F.reverse(word), short_word), True),
        (assigned, F.left(mixed, F.pmod(which, F.lit(9)).cast("int") + 3), True),
        (assigned, F.concat(F.left(mixed, F.lit(5)), pick(which, "&", "!", "$", "#", "@", "%", "."),
                            F.substring(mixed, 7, 4), pick(which, "", "!", "?")), True),
        (assigned, F.left(digits, F.pmod(which, F.lit(7)).cast("int") + 3), True),
        (assigned, F.concat(pick(which, "pässwört", "пароль", "密码", "contraseña"), F.left(digits, F.lit(2))), True),
        (name, F.concat(F.left(mixed, F.lit(7)), F.lit("."), F.substring(mixed, 9, 8)), True),
        (name, F.left(letters, F.lit(20)), True),
        (plain, F.concat(F.lit("AKIA"), F.upper(F.left(letters, F.lit(16)))), True),
        (plain, F.concat(pick(which, "ghp_", "sk_live_", "glpat-", "hf_"), F.left(letters, F.lit(30))), True),
        (url, F.concat(short_word, F.left(digits, F.pmod(which, F.lit(4)).cast("int"))), True),
        (url, F.left(mixed, F.pmod(which, F.lit(20)).cast("int") + 4), True),
        # Names of settings, which a value follows.
        (plain, F.concat(pick(which, "db", "app", "user", "s"), F.left(digits, F.lit(1)),
                         pick(F.xxhash64("id", F.lit(7)), "_password_", "_token_", "_secret_", "_api_key_"), word,
                         pick(which, "=", "", "=")), False),
        (url, pick(which, "<password>", "${PASSWORD}", "{{", "********", "$PASS"), False),
        (assigned, stand_in, False),
        (name, stand_in, False),
        (talk, prose, False),
        (talk, stand_in, False),
        (talk, F.concat_ws(",", prose, word, prose), False),
        (talk, F.repeat(pick(which, "日本語の文章", "русский текст", "中文文本"), 6), False),
        (name, F.left(hexed, F.lit(40)), True),
        (name, F.left(hexed, F.lit(16)), True),
        (name, F.left(hexed, F.lit(32)), True),
        (name, F.left(mixed, F.lit(24)), True),
        (name, F.left(mixed, F.lit(40)), True),
        (plain, F.concat(F.lit("AKIA"), F.upper(F.left(mixed, F.lit(16)))), True),
        (plain, F.concat(F.lit("ghp_"), F.left(mixed, F.lit(36))), True),
        (plain, F.concat(F.lit("sk_live_"), F.left(mixed, F.lit(24))), True),
        (other, F.left(hexed, F.lit(40)), False),
        (other, hexed, False),
        (other, F.left(hexed, F.lit(32)), False),
        (plain, F.left(hexed, F.lit(40)), False),
        (number, F.left(digits, F.lit(16)), False),
        (number, F.left(digits, F.lit(13)), False),
        (plain, F.concat_ws("-", F.left(hexed, F.lit(8)), F.substring(hexed, 9, 4),
                            F.substring(hexed, 13, 4), F.substring(hexed, 17, 12)), False),
        (plain, F.concat_ws("-", word, F.lit("2024"), F.left(digits, F.lit(2)), word), False),
        (plain, F.concat_ws("/", F.lit("files"), word, F.concat(word, F.left(digits, F.lit(3)))), False),
        (name, F.concat(F.lit("your_"), word, F.lit("_here_"), F.left(digits, F.lit(3))), False),
        (plain, F.concat(F.initcap(word), F.initcap(word), F.left(digits, F.lit(2))), False),
    ]
    cases = F.array(*[F.struct(b.alias("before"), v.alias("candidate"),
                               F.lit(float(s)).alias("secret")) for b, v, s in kinds])
    return spark.range(n).select(
        pick(F.xxhash64("id", F.lit(1)), "src0", "web", "code/main", "code/tests", "docs", "src7").alias("path"),
        F.element_at(cases, (F.col("id") % len(kinds) + 1).cast("int")).alias("c"),
        pick(F.xxhash64("id", F.lit(2)), " and the", "\" in", ".", "\n", "' de", ", so").alias("after"),
    ).select("path", "c.*", "after")


def train(findings: DataFrame, words: DataFrame) -> PipelineModel:
    """A forest fitted to labelled findings (path, candidate, before, after, secret 0 or 1)."""
    inputs = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(labelCol="secret", featuresCol="features", numTrees=40,
                                    maxDepth=9, seed=7)
    rows = inputs.transform(store(with_features(findings, words), "secrets"))
    return PipelineModel([inputs, forest.fit(rows)])


def find_secrets(documents: DataFrame, model: PipelineModel, words: DataFrame) -> DataFrame:
    """The secrets in ``doc_id, text, path`` rows: doc_id, nth, secret, score.

    A NULL or empty text has none; a NULL path counts as no path. Copies of a document have
    copies of its findings. ``score`` is the share of the forest that calls it a secret.
    """
    # Stored, because the features read the candidates twice and the search is the costly part.
    judged = model.transform(with_features(store(candidates(documents), "secrets"), words))
    return judged.where("prediction = 1").select(
        "doc_id", "nth", F.col("candidate").alias("secret"),
        vector_to_array("probability")[1].alias("score"))


def redact(documents: DataFrame, secrets: DataFrame) -> DataFrame:
    """``documents`` with every listed secret (doc_id, secret) in their text replaced.

    Short secrets are left alone inside longer words, of which they may be a part by chance.
    """
    listed = secrets.groupBy(F.col("doc_id").alias("_doc")).agg(F.sort_array(
        F.collect_set(F.struct(F.length("secret").alias("size"), "secret")), asc=False).alias("_secrets"))
    edge = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"

    def mask(text: Column, s: Column) -> Column:
        literal = F.concat(F.lit(f"{edge}\\Q"), F.replace(s["secret"], F.lit("\\E"), F.lit("\\E\\\\E\\Q")),
                           F.lit(f"\\E{edge}"))
        return F.when(s["size"] >= LONG_SECRET, F.replace(text, s["secret"], F.lit(MASK))).otherwise(
            F.regexp_replace(text, literal, F.lit(MASK)))

    clean = F.aggregate("_secrets", F.col("text"), mask)
    return documents.join(listed, F.col("doc_id").eqNullSafe(F.col("_doc")), "left").withColumn(
        "text", F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(clean)).select(
        *documents.columns)


def scan(documents: DataFrame) -> DataFrame:
    """Secrets in ``documents`` (doc_id, text, source) by a forest trained on the examples."""
    spark = documents.sparkSession
    words = store(dictionary(spark, os.path.join(os.environ["TOKENIZER_DIR"], WORDS_FILE)), "secrets")
    model = train(example_findings(spark), words)
    return find_secrets(documents.select("doc_id", "text", F.col("source").alias("path")), model, words)


def run_secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """All secrets of all documents, themselves not repeated: doc_id, nth, preview (the first
    characters), n_chars, secret_sha256, score."""
    return scan(read_table(spark, source_dir, "documents")).select(
        "doc_id", "nth", F.left("secret", F.lit(4)).alias("preview"),
        F.length("secret").alias("n_chars"), F.sha2("secret", 256).alias("secret_sha256"), "score")
