"""Licence scans: known licence sentences in order, matched against licence rules.

A text is cut into sentences, each is normalised to lower-case words, and known
sentences get an identifier. The identifiers of a text, in order, are then
matched against ordered rules: each match is noted and taken out of the sequence,
so that a rule for a short licence can't claim part of a longer one.

Everything is a column expression on the row's own text. No row is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: All that parts words once a sentence is normalised.
GAP = r"[^\p{L}\p{N}]+"

#: What every known sentence contains, however its words are parted; texts without it need no further look.
MARKS = "(?i)" + (
    "licen[sc]e|copyright|permission|redistribut|spdx|warrant|rights reserved|public domain"
    "|creative commons|cc by|neither the name|provided as is"
).replace(" ", GAP)

#: Beginnings of known sentences, for lines of comments that don't start with a capital letter and a small one.
_OPENING = (
    "(?:this|the) software is provided|the above copyright notice and this|permission (?:is hereby|to use)|redistribution and use"
    "|redistributions (?:of|in)|neither the name|you (?:may not use this file|can redistribute it)|copyright (?:c )?\\d{4}|all rights reserved|spdx"
    "|(?:this \\w+ (?:is|are) |the \\w+ (?:is|are) )?(?:dual )?(?:licen[sc]ed|released|distributed|available|published|provided) under"
    "|(?:this \\w+ is )?(?:released|dedicated) (?:in|into|to) the public domain"
).replace("c )?", "c" + GAP + ")?").replace(" ", GAP)

#: Capitalised words within the names of licences. A line that starts with one goes on with the sentence before.
_NAMES = r"(?:General|Lesser|Affero|Public|Licen[sc]e|Free|Software|Foundation|Version|Mozilla|Creative|Commons|Attribution|Non|Share)"

#: Ends of sentences: after a stop before white space, at lines without letters and digits, and at line ends before a list
#: mark, a number, a capitalised word or, after a comment mark, the beginning of a known sentence. Comment marks don't end one.
SENTENCE_END = "|".join([
    r"(?<=[.!?;])(?<!(?m:^)[ \t]{0,9}[;!]{1,9})\s++(?![^\p{L}\p{N}]*+(?i:either|version|nor)\b)",
    r"\n[^\p{L}\p{N}]*\n",
    r"(?<=(?i:reserved))[ \t\r]*+\n",
    r"\n(?=\s*+(?:\||-(?!-)))",
    r"\n(?=[\s*#/;%!-]*+(?:\d++[.)](?!\d)|(?!" + _NAMES + r"\b)\p{Lu}\p{Ll}))",
    r"\n(?=\s*+[*#/;%!-][\s*#/;%!-]*+(?i:" + _OPENING + "))",
])

_GRANT = r"^(?:this \w+ (?:is|are) |the \w+ (?:is|are) )?(?:dual )?(?:licen[sc]ed|released|distributed|available|published|provided) under (?:the )?(?:terms of )?(?:the )?"

#: Identifiers of licence sentences, each with a pattern on the normalised sentence. The first that fits names it.
SENTENCES = [
    ("spdx-mit", r"^spdx licen[sc]e identifier mit\b"),
    ("spdx-apache-2.0", r"^spdx licen[sc]e identifier apache 2 0\b"),
    ("spdx-bsd-3-clause", r"^spdx licen[sc]e identifier bsd 3 clause\b"),
    ("spdx-bsd-2-clause", r"^spdx licen[sc]e identifier bsd 2 clause\b"),
    ("spdx-gpl-3.0", r"^spdx licen[sc]e identifier gpl 3 0\b"),
    ("spdx-gpl-2.0", r"^spdx licen[sc]e identifier gpl 2 0\b"),
    ("mit-reference", _GRANT + r"(?:mit|expat) licen[sc]e\b"),
    ("apache-2.0-reference", _GRANT + r"apache (?:software )?licen[sc]e(?: version)? 2\b"),
    ("agpl-3.0-reference", _GRANT + r"gnu affero general public licen[sc]e\b.*\b(?:version|v) ?3\b"),
    ("lgpl-reference", _GRANT + r"gnu lesser general public licen[sc]e\b"),
    ("gpl-3.0-reference", _GRANT + r"gnu (?:general )?public licen[sc]e\b.*\b(?:version|v) ?3\b"),
    ("gpl-2.0-reference", _GRANT + r"gnu (?:general )?public licen[sc]e\b.*\b(?:version|v) ?2\b"),
    ("bsd-reference", _GRANT + r"bsd(?: 3 clause| 2 clause)? (?:style )?licen[sc]e\b"),
    ("mpl-2.0-reference", _GRANT + r"mozilla public licen[sc]e(?: version| v)? 2\b"),
    ("cc-by-nc-4.0-reference", _GRANT + r"(?:a )?(?:cc by nc 4 0|creative commons attribution non ?commercial 4 0)\b"),
    ("cc-by-sa-4.0-reference", _GRANT + r"(?:a )?(?:cc by sa 4 0|creative commons attribution share ?alike 4 0)\b"),
    ("cc-by-4.0-reference", _GRANT + r"(?:a )?(?:cc by 4 0|creative commons attribution 4 0)\b"),
    ("public-domain", r"^(?:this \w+ is |released |dedicated )(?:in|into|to) the public domain\b"),
    ("permission-grant", r"^permission is hereby granted free of charge to any person obtaining a copy\b"),
    ("permission-use-copy", r"^permission to use copy modify and or distribute this software for any purpose\b"),
    ("notice-included", r"^the above copyright notice and this permission notice shall be included\b"),
    ("as-is-mit", r"^the software is provided as is (?:without warranty of any kind|and the author disclaims)\b"),
    ("bsd-grant", r"^redistribution and use in source and binary forms with or without modification are permitted\b"),
    ("bsd-source", r"^(?:\d |\w )?redistributions of source code must retain the above copyright notice\b"),
    ("bsd-binary", r"^(?:\d |\w )?redistributions in binary form must reproduce the above copyright notice\b"),
    ("bsd-name", r"^(?:\d |\w )?neither the name of .*\bmay be used to endorse or promote\b"),
    ("bsd-as-is", r"^this software is provided by the copyright holders and contributors as is\b"),
    ("apache-compliance", r"^you may not use this file except in compliance with the licen[sc]e\b"),
    ("gpl-redistribute-3", r"^(?:this program is free software )?you can redistribute it and or modify it under the terms of the gnu general public licen[sc]e\b(?:(?! version ).)* version 3\b"),
    ("gpl-redistribute-2", r"^(?:this program is free software )?you can redistribute it and or modify it under the terms of the gnu general public licen[sc]e\b(?:(?! version ).)* version 2\b"),
    ("all-rights-reserved", r"^(?:copyright .*)?all rights reserved$"),
    ("copyright-line", r"^(?:c )?copyright (?:c )?\d{4}\b"),
]

#: Licences in order, each with the sentences that state it, in their order. A question mark: the sentence may be missing.
RULES = [
    ("MIT", ["spdx-mit"]),
    ("Apache-2.0", ["spdx-apache-2.0"]),
    ("BSD-3-Clause", ["spdx-bsd-3-clause"]),
    ("BSD-2-Clause", ["spdx-bsd-2-clause"]),
    ("GPL-3.0", ["spdx-gpl-3.0"]),
    ("GPL-2.0", ["spdx-gpl-2.0"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-name", "bsd-as-is?"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-as-is?"]),
    ("MIT", ["mit-reference?", "permission-grant", "notice-included", "as-is-mit?"]),
    ("ISC", ["permission-use-copy", "as-is-mit?"]),
    ("Apache-2.0", ["apache-2.0-reference", "apache-compliance?"]),
    ("GPL-3.0", ["gpl-redistribute-3"]),
    ("GPL-2.0", ["gpl-redistribute-2"]),
    ("MIT", ["mit-reference"]),
    ("AGPL-3.0", ["agpl-3.0-reference"]),
    ("LGPL", ["lgpl-reference"]),
    ("GPL-3.0", ["gpl-3.0-reference"]),
    ("GPL-2.0", ["gpl-2.0-reference"]),
    ("BSD", ["bsd-reference"]),
    ("MPL-2.0", ["mpl-2.0-reference"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4.0-reference"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4.0-reference"]),
    ("CC-BY-4.0", ["cc-by-4.0-reference"]),
    ("public-domain", ["public-domain"]),
    ("all-rights-reserved", ["all-rights-reserved"]),
]


def normalise(sentence: Column) -> Column:
    """Lower-case letters and digits, single blanks for all else."""
    return F.trim(F.regexp_replace(F.lower(sentence), GAP, " "))


def identify(sentence: Column) -> Column:
    """The identifier of a normalised sentence, null if it isn't known."""
    found = F.when(F.lit(False), F.lit(""))
    for name, pattern in SENTENCES:
        found = found.when(sentence.rlike(pattern), name)
    return found


def known_sentences(text: Column) -> Column:
    """The known sentences of a text in order: ``position`` among all its sentences, ``identifier``."""
    marked = F.filter(
        F.transform(F.split(text, SENTENCE_END), lambda s, i: F.struct(i.alias("position"), s.alias("sentence"))),
        lambda x: x.sentence.rlike(MARKS),
    )
    named = F.transform(marked, lambda x: F.struct(x.position.alias("position"), identify(normalise(x.sentence)).alias("identifier")))
    found = F.filter(named, lambda x: x.identifier.isNotNull())
    return F.when(text.rlike(MARKS), found).otherwise(F.array().cast("array<struct<position:int,identifier:string>>"))


def apply_rules(sentences: Column) -> Column:
    """Identifiers and licence names (after ``=``) of a text in order; each rule in turn puts its name in place of what it matches."""
    found = F.concat(F.lit(" "), F.array_join(F.transform(sentences, lambda x: F.concat(x.identifier, F.lit(" "))), ""))
    for name, stated in RULES:
        names = [(s.rstrip("?").replace(".", r"\."), s.endswith("?")) for s in stated]
        found = F.regexp_replace(found, "(?<= )" + "".join(f"(?:{s} )?" if maybe else f"{s} " for s, maybe in names), f"={name} ")
    return F.filter(F.split(found, " "), lambda x: x != "")


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id, licenses, sentences, unmatched`` for every row of ``docs(doc_id, text)``.

    ``licenses`` are the distinct names that the rules find, in the order of the
    text; ``unmatched`` are identifiers that no rule took up. A null or empty
    text has empty lists. Repeated rows stay; other columns are ignored.
    """
    rows = docs.select("doc_id", known_sentences(F.coalesce("text", F.lit(""))).alias("sentences"))
    named = rows.withColumn("names", apply_rules(F.col("sentences")))
    return named.select(
        "doc_id",
        F.array_distinct(F.transform(F.filter("names", lambda x: x.startswith("=")), lambda x: F.substring(x, 2, 99))).alias("licenses"),
        "sentences",
        F.filter("names", lambda x: ~x.startswith("=")).alias("unmatched"),
    )


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document states."""
    return scan(spark.read.parquet(f"{data_dir}/documents.parquet"))
