"""License scans with ordered signature rules, in DataFrame functions only.

Texts are brought to plain words.  One search for the names of all licenses and
for the notices tells whether any rule can match; only then is a text matched
against the rules whose keyword it holds.
A rule is a regular expression with a label and a priority.  Where one match
lies inside another, only the outer one counts; of equal ones, that of the rule
with the higher priority.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.values import let
from panelcast.llm.tables import read_documents

#: What stands between words; a word is a run of digits, ASCII letters and
#: characters beyond ASCII.
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: A text that holds one of these speaks of licenses.
CONTEXT = ("licens", "licenc", "copyright", "copyleft", "public domain", "warranty", "permission",
           "gpl", "creative commons", "cc0", "all rights reserved")
#: Keywords of names that programs, bodies or common things have too: "python 3"
#: means a license only in a text that speaks of licenses.
SHARED_NAMES = ("apache", "artistic", "boost", "bsd", "eclipse", "elastic", "expat", "isc", "mit",
                "ncsa", "openssl", "php", "postgresql", "python", "ruby", "sleepycat", "unicode",
                "vim", "w3c", "zlib")

#: Names made of everyday words: "the general public 7 days a week" means no license, so
#: a number after them counts only behind the word "license".
EVERYDAY_NAMES = ("academic", "business source", "common public", "database", "distribution",
                  "documentation", "educational", "font", "functional", "general public", "lesser", "library",
                  "open software", "public", "union", "universal")

#: Phrases that count by themselves, whatever the rules find around them.
BASE = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))

#: Label, keyword, and how plain lower-case text names the license.
NAMES = (
    ("0bsd", "bsd", "(?:0bsd|zero clause bsd|(?<![0-9] )0 bsd)"),  # no version's last digit
    ("aal", "attribution", "attribution assurance"),
    ("afl", "academic", "academic free"),
    ("agpl", "affero", "(?:gnu )?affero general public"),
    ("apache", "apache", "apache(?: software)?"),
    ("apsl", "apple", "apple public source"),
    ("artistic", "artistic", "(?:perl )?artistic"),
    ("blueoak", "blue oak", "blue oak model"),
    ("bsd", "bsd", "(?:(?:2|3|4|two|three|four) clause |modified |simplified |new )?bsd"),
    ("bsl", "business source", "business source"),
    ("boost", "boost", "boost(?: software)?"),
    ("cc0", "cc0", "cc0(?: universal)?"),
    ("cc-by", "cc by", "cc by"),
    ("cc-by-nc", "cc by nc", "cc by nc"),
    ("cc-by-nc-nd", "cc by nc nd", "cc by nc nd"),
    ("cc-by-nc-sa", "cc by nc sa", "cc by nc sa"),
    ("cc-by-nd", "cc by nd", "cc by nd"),
    ("cc-by-sa", "cc by sa", "cc by sa"),
    ("cc-by", "attribution", "creative commons attribution"),
    ("cc-by-nc", "commercial", "creative commons attribution non ?commercial"),
    ("cc-by-sa", "share", "creative commons attribution share ?alike"),
    ("cc-by-nd", "deriv", "creative commons attribution no ?deriv(?:ative)?s"),
    ("cddl", "distribution", "common development and distribution"),
    ("cecill", "cecill", "cecill"),
    ("cpal", "attribution", "common public attribution"),
    ("cpl", "common public", "common public"),
    ("ecl", "educational", "educational community"),
    ("eclipse", "eclipse", "eclipse(?: public| distribution)?"),
    ("elastic", "elastic", "elastic"),
    ("eupl", "union", "european union public"),
    ("fdl", "documentation", "(?:gnu )?free documentation"),
    ("fsl", "functional", "functional source"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("gpl", "general public", "(?:gnu )?general public"),
    ("ipl", "ibm", "ibm public"),
    ("isc", "isc", "isc"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public"),
    ("lgpl", "library", "(?:gnu )?library general public"),
    ("lppl", "latex", "latex project public"),
    ("mit", "mit", "mit"),
    ("mit", "expat", "expat"),
    ("mozilla", "mozilla", "mozilla public"),
    ("ms-pl", "microsoft", "microsoft public"),
    ("ms-rl", "microsoft", "microsoft reciprocal"),
    ("mulan", "mulan", "mulan (?:psl|permissive software)"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa(?: open source)?"),
    ("odbl", "database", "open (?:data commons open )?database"),
    ("ofl", "font", "(?:sil )?open font"),
    ("openssl", "openssl", "openssl"),
    ("osl", "open software", "open software"),
    ("php", "php", "php"),
    ("postgresql", "postgresql", "postgresql"),
    ("psf", "python", "python(?: software foundation)?"),
    ("qpl", "public", "q public"),
    ("ruby", "ruby", "ruby"),
    ("sspl", "server side", "server side public"),
    ("sleepycat", "sleepycat", "sleepycat"),
    ("unicode", "unicode", "unicode"),
    ("unlicense", "unlicense", "unlicense"),
    ("upl", "universal", "universal permissive"),
    ("vim", "vim", "vim"),
    ("w3c", "w3c", "w3c(?: software)?"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("zope", "zope", "zope public"),
)
_LICENSE = "(?: public)?(?: licen[sc]es?)?"
_VERSION = "(?: version| v)?(?: v?[0-9]+){1,2}(?: (?:international|unported|generic))?"
_GRANT = ("(?:licen[sc]ed|released|distributed|published|available|provided|covered)"
          "(?: [^ ]+){0,3} %s(?: the)?(?: terms of(?: the)?)? {name}"
          + _LICENSE + "(?:" + _VERSION + ")?")
_NUMBERED = "{name}" + _LICENSE + _VERSION
_LICENSE_NUMBERED = "{name}(?: public)? licen[sc]es?" + _VERSION
#: A Creative Commons version, unlike the time in "send a cc by 5 pm", has two parts.
_CC_NUMBERED = "{name}" + _LICENSE + "(?: version| v)? v?[1-4] 0(?: (?:international|unported|generic))?"
#: Priority, confidence, and the sentence around a name.
FORMS = (
    (1, 1.0, _GRANT % "under"),
    (1, 1.0, _GRANT % "by"),
    (2, 0.9, "spdx licen[sc]e identifier {name}(?:" + _VERSION + ")?"),
    (3, 0.8, _NUMBERED),
    (4, 0.7, "{name} licen[sc]es?"),
)
#: Label, keyword, confidence, and text that is a notice without a name.
NOTICES = (
    ("bsd", "redistribution", 0.9, "redistribution and use in source and binary forms with or "
                                   "without modification are permitted"),
    ("apache", "compliance", 0.9, "you may not use this file except in compliance with the license"),
    ("boost", "permission", 0.9, "permission is hereby granted free of charge to any person or "
                                 "organization obtaining a copy of the software"),
    ("unlicense", "unencumbered", 0.9, "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "want to", 0.9, "you just do what the fuck you want to"),
    ("zlib", "misrepresented", 0.9, "the origin of this software must not be misrepresented"),
    ("isc", "permission", 0.9, "permission to use copy modify and or distribute this software for "
                               "any purpose with or without fee is hereby granted"),
    ("mit", "permission", 0.9, "permission is hereby granted free of charge to any person "
                               "obtaining a copy of this software"),
    ("no-warranty", "warranty", 0.5, "provided as is without warranty of any kind"),
    ("proprietary", "reserved", 0.6, "all rights reserved"),
    ("public-domain", "domain", 0.7, "(?:released|dedicated|placed) (?:in)?to the public domain"),
)


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float
    #: What every match holds from the start of a word on; the whole pattern if empty.
    name: str = ""
    #: Whether the rule counts only in texts that speak of licenses.
    in_context: bool = False


def signature_rules() -> list[Rule]:
    """All rules, the most telling first: each form around each name, and the
    notices.  Patterns match whole words between single spaces."""
    def in_context(form: str, keyword: str) -> bool:
        # "published by mit" and "python 3" seldom mean a license
        return form == _GRANT % "by" or form == _NUMBERED and keyword in SHARED_NAMES

    def around(form: str, keyword: str) -> str:
        if form != _NUMBERED:
            return form
        if keyword in EVERYDAY_NAMES:
            return _LICENSE_NUMBERED
        return _CC_NUMBERED if keyword.startswith("cc by") else form

    rules = [Rule(label, keyword, around(form, keyword).replace("{name}", name), priority, confidence, name,
                  in_context(form, keyword))
             for (priority, confidence, form), (label, keyword, name) in product(FORMS, NAMES)]
    rules += [Rule(label, keyword, text, 0, confidence)
              for label, keyword, confidence, text in NOTICES]
    return sorted(rules, key=lambda r: r.priority)


def _plain(text: Column) -> Column:
    """Lower-case words, each with a space before it, and a space at the end."""
    words = F.btrim(F.regexp_replace(text, NOT_WORD, " "), F.lit(" "))
    lower = F.translate(words, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.concat(F.lit(" "), lower, F.lit(" "))


def _count_words(plain: Column) -> Column:
    return F.when(plain == "  ", 0).otherwise(_spaces(plain) - 1)


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _matches(plain: Column, rules: Column) -> Column:
    """Every match of every rule whose keyword is there, with its number of
    words and the number of words since the match before it."""
    def of_rule(rule: Column) -> Column:
        pattern = F.concat(F.lit(" (?:"), rule["pattern"], F.lit(")(?= )"))
        found = F.regexp_extract_all(plain, pattern, F.lit(0))
        return let(F.split(plain, pattern, F.lit(-1)), lambda between: F.transform(
            found, lambda text, k: F.struct(
                rule["number"].alias("rule"), k.alias("k"), _spaces(text).alias("length"),
                _spaces(F.get(between, k)).alias("gap"))))

    return F.flatten(F.transform(
        let(reduce(or_, (F.contains(plain, F.lit(c)) for c in CONTEXT)), lambda speaks: F.filter(
            rules, lambda r: F.contains(plain, r["keyword"]) & (speaks | ~r["in_context"]))), of_rule))


def _chosen(rules: list[Rule], field: str) -> Column:
    """A field of the rule that column ``rule`` numbers."""
    return F.get(F.array(*(F.lit(getattr(r, field)) for r in rules)), F.col("rule"))


def scan_licenses(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """License phrases and labels of every document.

    Returns a row for each input row: doc_id, ``n_words``, the number of places
    of base phrases with the first and last of them (counted in words from 0),
    their labels, the labels of all detections, the highest confidence, and
    ``detections`` (label, start, length in words, confidence) as the rules left
    them.  A null text counts as empty; null or repeated doc_ids give rows of
    their own; further columns are ignored; an empty table gives no rows.
    """
    rules = signature_rules() if rules is None else rules
    base = [Rule(label, "license", phrase, 9, 0.5) for label, phrase in BASE]
    every = base + rules
    table = F.array(*(F.struct(F.lit(k).alias("number"), F.lit(r.keyword).alias("keyword"),
                               F.lit(r.pattern).alias("pattern"),
                               F.lit(r.in_context).alias("in_context")) for k, r in enumerate(every)))
    gate = " (?:" + "|".join(dict.fromkeys(r.name or r.pattern for r in every)) + ")(?= )"
    scanned = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), let(
        _plain(F.coalesce(F.col("text"), F.lit(""))), lambda plain: F.struct(
            _count_words(plain).cast("long").alias("n_words"),
            F.when(plain.rlike(gate), _matches(plain, table)).alias("found"))).alias("scan")).select(
                "doc_id", "row", "scan.*")
    # one short row for each match, or for a document without any
    rows = scanned.repartition("row").select(
        "doc_id", "row", "n_words", F.explode_outer("found").alias("m")).select(
        "doc_id", "row", "n_words", "m.*")
    in_rule = Window.partitionBy("row", "rule").orderBy("k")
    placed = rows.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(in_rule)).withColumns({
        "start": F.col("end") - F.col("length"), "is_base": F.col("rule") < len(base)})
    outer_first = Window.partitionBy("row").orderBy(
        "start", F.desc("end"), "rule").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.max(F.when(~F.col("is_base"), F.col("end"))).over(outer_first)
    resolved = placed.withColumn("inside", F.coalesce(reach >= F.col("end"), F.lit(False))).withColumns({
        "label": _chosen(every, "label"), "confidence": _chosen(every, "confidence"),
        "counts": ~F.col("is_base") & ~F.col("inside")})
    at_base = F.when(F.col("is_base"), F.col("start")).cast("long")
    base_labels = F.collect_set(F.when(F.col("is_base"), F.col("label")))
    labels = F.collect_set(F.when(F.col("is_base") | F.col("counts"), F.col("label")))
    detection = F.when(F.col("counts"), F.struct("start", "length", "label", "confidence"))
    return resolved.groupBy("row", "doc_id", "n_words").agg(
        F.count(at_base).alias("n_base"), F.min(at_base).alias("first_word"),
        F.max(at_base).alias("last_word"),
        F.array_join(F.sort_array(base_labels), ",").alias("base_labels"),
        F.array_join(F.sort_array(labels), ",").alias("labels"),
        F.coalesce(F.max(F.when(F.col("is_base") | F.col("counts"), F.col("confidence"))),
                   F.lit(0.0)).alias("score"),
        F.sort_array(F.collect_list(detection)).alias("detections")).drop("row")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and labels of every document of the documents table."""
    return scan_licenses(read_documents(spark, tables_dir)).drop("detections")
