"""Recurring lines across documents, found with a log-template tree in DataFrame operations.

A line's words that carry a digit are variable fields. The tree has a fixed
depth: the number of words, then the leading words, lead to a leaf. A leaf's
template is its most frequent line, and a line of ten or more words belongs to
it when at least four fifths of its sections agree, so one more field may vary;
any other line is a template of its own. Templates that occur in enough documents are boilerplate,
and so is a long line from its second document on: they stay in the first
document and are dropped from the others. Short sentences such as 'The end.' recur
by themselves, and more of them as the data grow, so a short template must also be
far more frequent than its words let expect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from octaspace.llm.frames import settle

SECTIONS = 5
#: Bytes from which a line is long. Unlike words, they also measure text without spaces.
LONG = 40
#: A short template is boilerplate from this many times its expected number of lines on, once for each of its
#: words, because words of a sentence belong together and to one language.
UNEXPECTED = 10
#: Scripts without spaces between words: there a field ends with its digits and Latin letters.
SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
UNSPACED = SCRIPTS + "，。、！？：；「」（）"
FIELD = rf"(?<![^\s{UNSPACED}])[^\s0-9{UNSPACED}]*[0-9][^\s{UNSPACED}]*"


#: What counts as a word in expectations: a run of letters, or one letter of these scripts.
WORD = rf"[a-z[\p{{L}}&&[^{SCRIPTS}]]]+|\p{{L}}"


def _document_key(ident: str, text: str) -> Column:
    return F.xxhash64(ident, text)


def line_rows(docs: DataFrame, ident: str, text: str, depth: int) -> DataFrame:
    """One row per distinct line of a document: its hash, whether it is long, its text if not, its leaf and the hash of each section.

    Lines without a letter, such as blank ones, rules and brackets, are layout or
    figures: they count only when they are long and hold a digit.
    """
    lines = docs.select(_document_key(ident, text).alias("doc"), F.col(ident).alias("id"), F.explode(F.array_distinct(F.split(text, "\n"))).alias("line"))
    lines = lines.withColumn("long", F.octet_length("line") >= LONG)
    lines = lines.where(F.col("line").rlike(r"\p{L}") | (F.col("long") & F.col("line").rlike("[0-9]")))
    masked = lines.withColumn("masked", F.when(F.col("line").rlike("[0-9]"), F.regexp_replace("line", FIELD, "<*>")).otherwise(F.col("line")))
    # Without words around them the fields are the content.
    plain = F.when(F.col("masked").rlike(r"\p{L}"), F.col("masked")).otherwise(F.col("line"))
    words = masked.select("doc", "id", F.xxhash64("line").alias("line"), "long", F.when(~F.col("long"), F.col("line")).alias("short"), F.split(F.trim(plain), r"\s+").alias("words"))
    counted = words.withColumn("n", F.size("words"))

    def cut(i: int) -> Column:
        return F.floor(F.col("n") * i / SECTIONS).cast("int")

    # With a single word or none in a section, a fifth of a line is as much as its meaning.
    loose = F.col("n") >= 2 * SECTIONS
    sections = {f"s{i}": F.xxhash64(F.slice("words", cut(i) + 1, cut(i + 1) - cut(i))) for i in range(SECTIONS)}
    return counted.select("doc", "id", "line", "long", "short", F.xxhash64("n", F.slice("words", 1, depth)).alias("leaf"), loose.alias("loose"), *(c.alias(n) for n, c in sections.items()))


def _words(line: str) -> Column:
    return F.regexp_extract_all(F.lower(line), F.lit(WORD), F.lit(0))


def usual_templates(templates: DataFrame, short_lines: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """Those of ``templates`` (``template``, its number of ``lines``, one of them in ``short``) that are no surprise.

    The expected number of lines is that of ``short_lines`` with as many words,
    times the share of each word among the words of all documents. The template's own
    lines are left out of both, so a word that stands nowhere else is always a
    surprise. Both numbers grow alike with the data.
    """
    lines = docs.select(F.explode(F.array_distinct(F.split(text, "\n"))).alias("line"))
    vocabulary = settle(lines.select(F.explode(_words("line")).alias("word")).groupBy("word").agg(F.count("*").alias("seen")))
    total = vocabulary.agg(F.coalesce(F.sum("seen"), F.lit(1))).first()[0]
    lengths = short_lines.groupBy(F.size(_words("short")).alias("size")).agg(F.count("*").alias("alike"))
    words = templates.select("template", "lines", F.size(_words("short")).alias("size"), F.explode(_words("short")).alias("word"))
    times = words.groupBy("template", "lines", "size", "word").agg(F.count("*").alias("times")).join(vocabulary, "word")
    elsewhere = F.col("seen") - F.col("times") * F.col("lines")
    share = F.when(elsewhere > 0, F.col("times") * F.log(elsewhere / total)).otherwise(float("-inf"))
    chances = times.groupBy("template", "lines", "size").agg(F.exp(F.sum(share)).alias("chance"))
    expected = (F.col("alike") - F.col("lines")) * F.col("chance")
    return chances.join(lengths, "size").where(F.col("lines") < F.pow(F.lit(UNEXPECTED), "size") * expected).select("template")


def recurring_lines(docs: DataFrame, ident: str = "doc_id", text: str = "text", min_docs: int = 10, depth: int = 3) -> DataFrame:
    """Lines to drop: ``doc`` (hash of id and text) and ``lines`` (hashes of its lines).

    They are the lines of templates that occur in at least ``min_docs``
    documents, unusually often if they are short, and long lines that occur in two, but for the document with the
    smallest id. Repeated rows are one
    document; documents without an id come last.
    """
    rows = settle(line_rows(docs, ident, text, depth))
    sections = [f"s{i}" for i in range(SECTIONS)]
    busy = rows.groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") >= min_docs).select("leaf")
    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "doc")).alias("first")
    long = rows.where("long")
    copied = long.groupBy("line").agg(first, F.min("doc").alias("least"), F.max("doc").alias("most")).where("least != most")
    copies = long.select("doc", "line").join(copied.select("line", F.col("first.doc").alias("owner")), "line").where(F.col("doc") != F.col("owner"))
    short_lines = rows.where("short is not null")
    rows = rows.join(busy, "leaf", "left_semi")
    kinds = rows.groupBy("leaf", *sections).agg(F.count("*").alias("n"))
    models = kinds.groupBy("leaf").agg(F.max(F.struct("n", *sections)).alias("model"))
    agreeing = sum((F.col(s) == F.col(f"model.{s}")).cast("int") for s in sections)
    template = F.when(agreeing >= F.when(F.col("loose"), SECTIONS - 1).otherwise(SECTIONS), F.col("leaf")).otherwise(F.xxhash64("leaf", *sections))
    placed = settle(rows.join(models, "leaf").select("doc", "id", "line", "short", template.alias("template")))
    users = placed.groupBy("template", "doc").agg(F.first("id").alias("id"), F.count("*").alias("lines"), F.min("short").alias("short"))
    common = users.groupBy("template").agg(F.count("*").alias("n"), first, F.sum("lines").alias("lines"), F.min("short").alias("short"))
    common = settle(common.where(F.col("n") >= min_docs))
    common = common.join(usual_templates(common.where("short is not null"), short_lines, docs, text), "template", "left_anti")
    dropped = placed.join(common.select("template", F.col("first.doc").alias("owner")), "template").where(F.col("doc") != F.col("owner"))
    return dropped.select("doc", "line").unionByName(copies.select("doc", "line")).groupBy("doc").agg(F.collect_set("line").alias("lines"))


def drop_recurring_lines(docs: DataFrame, ident: str = "doc_id", text: str = "text", min_docs: int = 10, depth: int = 3) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``, and ``n_lines`` and ``n_dropped``.

    Every row stays, also one whose text is then empty. A null text stays null
    and has no lines; blank lines and short ones without a letter always stay, as
    do repeats of a line within the document that keeps it.
    """
    found = recurring_lines(docs, ident, text, min_docs, depth).withColumnRenamed("lines", "dropped")
    others = F.struct(*[c for c in docs.columns if c not in (text, "n_lines", "n_dropped")]).alias("row")
    joined = docs.select(others, F.col(text).alias("body"), _document_key(ident, text).alias("doc")).join(found, "doc", "left")
    lines = F.split("body", "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("dropped", F.xxhash64(line)))
    changed = F.when(F.col("dropped").isNull(), F.col("body")).otherwise(F.array_join(kept, "\n"))
    n_lines = F.when(F.col("body").isNull(), F.lit(0)).otherwise(F.size(lines))
    n_dropped = F.when(F.col("dropped").isNull(), F.lit(0)).otherwise(F.size(lines) - F.size(kept))
    new = {text: changed, "n_lines": n_lines.cast("long"), "n_dropped": n_dropped.cast("long")}
    order = [c for c in docs.columns if c not in ("n_lines", "n_dropped")] + ["n_lines", "n_dropped"]
    return joined.select(*(new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in order))
