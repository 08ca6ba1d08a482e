"""Finding licence statements and naming the licence's family.

A text is read paragraph by paragraph.  A paragraph is a line, with the lines after
it over which a statement is wrapped.  A logistic regression on words and word pairs
gives the family of each paragraph that has a word of licensing or a licence's name in it; it is
trained on statements made from each family's names, on sentences that only talk
about licences, and on ordinary paragraphs of the corpus.  A family counts only if
its probability is above what 99 % of the paragraphs without a licence reach, and
if the paragraph has the licence's name and shares enough word pairs with one of the family's templates.
"""

from __future__ import annotations

import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Names by which statements refer to each family.  Any other version reads the same.
FAMILIES = {
    "apache": ["Apache License, Version 2.0", "Apache License", "Apache-2.0"],
    "mit": ["MIT License", "MIT"],
    "bsd": ["BSD 3-Clause License", "BSD license", "BSD-3-Clause"],
    "gpl": ["GNU General Public License, version 3", "GNU General Public License", "GNU GPL v3", "GPL-3.0-or-later", "GPL-2.0"],
    "lgpl": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License", "GNU LGPL v3", "LGPL-2.1-or-later", "LGPL-3.0"],
    "agpl": ["GNU Affero General Public License, version 3", "GNU Affero General Public License", "GNU AGPL v3", "AGPL-3.0-or-later", "AGPL-3.0"],
    "mpl": ["Mozilla Public License, version 2.0", "Mozilla Public License", "MPL-2.0"],
    "isc": ["ISC License", "ISC license"],
    "epl": ["Eclipse Public License, version 2.0", "Eclipse Public License", "EPL-2.0"],
    "unlicense": ["Unlicense"],
    "cc-by": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "cc-by-sa": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc-by-nc": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-nd": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "cc0": ["CC0 1.0 Universal public domain dedication", "CC0"],
}
#: The words, as ``_words`` gives them, by which a paragraph names a family.  "mit" alone is a common word in German.
NAMES = {
    "apache": ["apache license", "apache 0"],
    "mit": ["mit license", "license mit", "identifier mit", "under mit", "under the mit", "under a mit", "terms of the mit", "unter mit", "der mit lizenz", "licencia mit", "bajo mit"],
    "bsd": ["bsd license", "bsd 0"],
    "gpl": ["gnu general public license", "gpl"],
    "lgpl": ["gnu lesser general public license", "lgpl"],
    "agpl": ["gnu affero general public license", "agpl"],
    "mpl": ["mozilla public license", "mpl 0"],
    "isc": ["isc license", "identifier isc"],
    "epl": ["eclipse public license", "epl 0"],
    "unlicense": ["unlicense"],
    "cc-by": ["cc by", "creative commons attribution"],
    "cc-by-sa": ["cc by sa", "creative commons attribution sharealike"],
    "cc-by-nc": ["cc by nc", "creative commons attribution noncommercial"],
    "cc-by-nd": ["cc by nd", "creative commons attribution noderivatives"],
    "cc0": ["cc 0"],
}
#: Wordings of a statement about a named licence.
STATEMENTS = ["Licensed under {}.", "Licensed under the {}.", "This work is licensed under the {}.", "This work is licensed under a {}.", "Released under the {}.",
              "This project is released under {}.", "SPDX-License-Identifier: {}", "Distributed under the terms of the {}.", "Available under the {} license.", "License: {}"]
#: The same in German, French and Spanish.
TRANSLATED = ["Lizenziert unter {}.", "Veröffentlicht unter der {}-Lizenz.", "Dieses Werk steht unter der {}-Lizenz.",
              "Sous licence {}.", "Publié sous la licence {}.", "Ce document est distribué sous licence {}.",
              "Licenciado bajo {}.", "Publicado bajo la licencia {}.", "Esta obra está bajo la licencia {}."]
#: Statements that name no licence, by family.
NOTICES = {
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
    "proprietary": [s.format(reserved) for s in ("{}", "Copyright. {}", "Copyright 2020 the authors. {}", "{} 2020.")
                    for reserved in ("All rights reserved.", "Alle Rechte vorbehalten.", "Tous droits réservés.", "Todos los derechos reservados.")] + [
                    "All rights reserved worldwide.",
                    "No part of this publication may be reproduced without prior written permission.",
                    "This text may not be reproduced without prior written permission of the publisher."],
}
#: Sentences with words of licensing that license nothing.
UNRELATED = ["You need a driving licence to rent a car.", "The licence fee rises next year.", "His fishing license had expired.", "She asked for permission to leave.",
             "The city will license new taxis in spring.", "Copyright law is taught in the third year.", "The agency may revoke a permit or license.",
             "They were licensed to sell food at the market.", "Which license should I choose for my project?", "Permission to land was denied.",
             "The museum released a list of works.", "The software update was released on Monday.", "Version 2.0 of the report is available.",
             "Er fährt seit Jahren ohne Lizenz.", "Ein Taxi mit Lizenz wartet vor dem Haus.", "Änderungen sind vorbehalten.", "Il a obtenu sa licence de droit en juin.",
             "Les places sont réservées aux membres.", "La licencia de obras tarda tres meses.", "Los asientos están reservados para los socios."]
#: Words of licensing that need no licence's name.
LICENSING = r"licen[sc]|lizen[sz]|copyright|all\W+rights\W+reserved|rechte\W+vorbehalten|droits\W+réservés|derechos\W+reservados|permission|redistribution|public\W+domain"


#: Numbers of versions; all read as 0.
VERSION = r"v?[0-9]+(?:\.[0-9]+)*"


def _plain_words(text: str) -> list[str]:
    """What ``_words`` makes of the texts above."""
    return re.findall(r"[^\W_]+", re.sub(VERSION, " 0 ", text.lower().replace("licence", "license")))


def _markers() -> str:
    """A pattern for words of licensing and for the names that have none, in any version and with any hyphens."""
    names = [name.split() for names in NAMES.values() for name in names if not re.search(LICENSING, name)]
    firsts = "|".join(sorted({name[0] for name in names}))
    # Looking for a first word is much cheaper than for a word boundary at every letter
    return rf"{LICENSING}|(?={firsts})\b(?:{'|'.join(sorted({r'\W+'.join(name).replace(r'\W+0', r'\W*v?[0-9]') for name in names}))})"


#: A paragraph without any of these is no licence statement.
MARKERS = _markers()


def _words(text: Column) -> Column:
    plain = F.regexp_replace(F.replace(F.lower(text), F.lit("licence"), F.lit("license")), VERSION, " 0 ")
    return F.filter(F.split(plain, r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _names(family: Column, words: Column) -> Column:
    """Whether the words name the family, and not just as the beginning of another one's longer name."""
    said = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    named = F.lit(False)
    for one, names in NAMES.items():
        longer = lambda name: [n[len(name) + 1:] for other, more in NAMES.items() if other != one for n in more if n.startswith(name + " ")]
        pattern = "|".join(f" {name} " + (f"(?!(?:{'|'.join(longer(name))}) )" if longer(name) else "") for name in names)
        named = F.when(family == one, said.rlike(pattern)).otherwise(named)
    return named


def _pairs(words: Column) -> Column:
    """Each two neighbouring words, joined by a space."""
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.array_distinct(F.zip_with(F.slice(words, 1, n), F.slice(words, 2, n), lambda a, b: F.concat(a, F.lit(" "), b)))


def _paragraphs(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``line`` (from 0) and ``paragraph``: each line, joined with the next ones while a statement goes on.

    It goes on where no sentence ends with the line, and its last word, if no number, and the
    first of the next are neighbours in a template.
    """
    pairs = sorted({f"{a} {b}" for _, text, _ in _statements(STATEMENTS) for words in [_plain_words(text)] for a, b in zip(words, words[1:]) if a != "0"})
    first = lambda line: F.get(_words(F.substring(line, 1, 80)), F.lit(0))
    last = lambda line: F.when(~line.rlike(r"[.!?]\s*$"), F.element_at(F.concat(F.array(F.lit("")), _words(F.substring(line, -80, 80))), -1)).otherwise("")
    lines = texts.where(F.col("text").isNotNull()).select("doc_id", F.split("text", "\n").alias("lines"))
    # Lambdas refer to no computed array but "lines": Spark could compute it anew for every element
    breaks = F.zip_with(F.transform("lines", last), F.slice(F.transform("lines", first), 2, F.size("lines")),
                        lambda a, b: ~F.coalesce(F.concat_ws(" ", a, b).isin(pairs), F.lit(False)))
    ends = F.filter(F.transform(breaks, lambda new, i: F.when(new, i + 1)), lambda i: i.isNotNull())  # the last line always ends a paragraph
    starts = lines.select("doc_id", "lines", ends.alias("ends"))
    joined = F.zip_with(F.concat(F.array(F.lit(0)), F.slice("ends", 1, F.size("ends") - 1)), F.col("ends"), lambda i, end: F.struct(
        i.alias("line"), F.array_join(F.slice("lines", i + 1, end - i), "\n").alias("paragraph")))
    return starts.select("doc_id", F.explode(joined).alias("found")).select("doc_id", "found.line", "found.paragraph")


def _with_terms(paragraphs: DataFrame) -> DataFrame:
    """Adds ``words``, ``pairs`` and ``terms``, the distinct words and word pairs of ``paragraph``."""
    return (paragraphs.withColumn("words", _words(F.col("paragraph"))).withColumn("pairs", _pairs(F.col("words")))
            .withColumn("terms", F.concat(F.array_distinct("words"), "pairs")))


def _statements(wordings: list[str]) -> list[tuple[str, str, bool]]:
    """Family and text of each statement, and whether it names the licence."""
    named = [(family, s.format(name), True) for family, names in FAMILIES.items() for name in names for s in wordings]
    return named + [(family, text, False) for family, texts in NOTICES.items() for text in texts]


def templates(spark: SparkSession) -> DataFrame:
    """Every statement that names a licence and every notice, with its family."""
    return spark.createDataFrame(_statements(STATEMENTS + TRANSLATED), "family string, paragraph string, named boolean")


class LicenseModel:
    """A fitted pipeline, its classes in order and the probability that a licence must exceed."""

    def __init__(self, pipeline: PipelineModel, families: list[str], threshold: float):
        self.pipeline, self.families, self.threshold = pipeline, families, threshold

    def predict(self, paragraphs: DataFrame) -> DataFrame:
        """Adds the likeliest ``family`` and its ``probability``; class 0 is "unknown"."""
        scored = self.pipeline.transform(paragraphs).withColumn("shares", vector_to_array("probability"))
        best = F.array_max("shares")
        place = (F.array_position("shares", best) - 1).cast("int")
        return scored.select(*paragraphs.columns, F.array(*map(F.lit, self.families))[place].alias("family"), best.alias("probability"))


def train_licenses(spark: SparkSession, ordinary: DataFrame) -> LicenseModel:
    """Trains on the templates, on unrelated sentences and on ``ordinary`` paragraphs, which license nothing.

    Half of the paragraphs without a licence are held out to set the threshold.
    """
    families = ["unknown", *sorted({*FAMILIES, *NOTICES})]
    number = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1
    unrelated = spark.createDataFrame([(s,) for s in UNRELATED], "paragraph string").union(ordinary.select("paragraph"))
    unrelated = unrelated.select(F.lit("unknown").alias("family"), "paragraph", (F.xxhash64("paragraph") % 2 == 0).alias("held_out"))
    rows = _with_terms(templates(spark).select("family", "paragraph", F.lit(False).alias("held_out")).union(unrelated)).withColumn("label", number.cast("double"))
    # There are far more paragraphs without a licence than statements, and a few thousand rows are one task's work
    rows = rows.withColumn("weight", F.when(F.col("label") == 0, 0.1).otherwise(1.0)).coalesce(1).cache()
    stages = [CountVectorizer(inputCol="terms", outputCol="counts", vocabSize=4096, minDF=2.0, binary=True),
              LogisticRegression(featuresCol="counts", labelCol="label", weightCol="weight", family="multinomial", regParam=0.002, maxIter=50)]
    model = LicenseModel(Pipeline(stages=stages).fit(rows.where("not held_out")), families, 0.5)
    held_out = model.predict(rows.where("held_out").select("terms")).where("family != 'unknown'")
    count = rows.where("held_out").count()
    # The probability that 1 % of the held-out paragraphs reach
    over = held_out.orderBy(F.desc("probability")).limit(count // 100 + 1).agg(F.count("*"), F.min("probability")).first()
    rows.unpersist()
    model.threshold = max(0.5, over[1]) if over[0] > count // 100 else 0.5
    return model


def find_licenses(docs: DataFrame, least_overlap: float = 0.6, most_ordinary: int = 2000) -> DataFrame:
    """Every paragraph of ``docs`` (``doc_id, text``) that speaks of licensing, with the licence's family.

    ``paragraph`` is the number of its first line, from 0.  ``family`` is "unknown" where the
    classifier isn't sure or no template confirms it: ``overlap`` is the share of
    the closest template's word pairs that the paragraph has.  A template that names
    a licence counts only if the paragraph names the same one.  Null and empty texts
    have no paragraphs.  The model's ordinary paragraphs are ``most_ordinary`` of
    those without a word of licensing, from the documents whose ids hash lowest.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    chosen = texts.where(F.col("text").isNotNull()).select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(most_ordinary // 2)
    some = texts.join(F.broadcast(chosen), "doc_id")  # at most most_ordinary ids
    ordinary = (_paragraphs(some)
                .where((F.trim("paragraph") != "") & ~F.lower("paragraph").rlike(MARKERS))
                .orderBy(F.xxhash64("doc_id", "line"), "doc_id", "line", "paragraph").limit(most_ordinary))
    model = train_licenses(spark, ordinary)
    marked = texts.where(F.lower("text").rlike(MARKERS))  # a paragraph's marker is also one of its text, so most texts needn't be split
    paragraphs = _paragraphs(marked).where(F.lower("paragraph").rlike(MARKERS))
    judged = model.predict(_with_terms(paragraphs))
    known = _with_terms(templates(spark)).groupBy("family").agg(F.collect_set(F.struct("pairs", "named")).alias("templates"))
    share = lambda t: F.size(F.array_intersect(t["pairs"], F.col("pairs"))) / F.greatest(F.size(t["pairs"]), F.lit(1))
    overlap = F.array_max(F.transform("templates", lambda t: F.when(F.col("names_it") | ~t["named"], share(t)).otherwise(0.0)))
    judged = (judged.withColumn("names_it", _names(F.col("family"), F.col("words"))).join(F.broadcast(known), "family", "left")  # one row per family
              .withColumn("overlap", F.coalesce(overlap, F.lit(0.0))))
    sure = (F.col("probability") >= model.threshold) & (F.col("overlap") >= least_overlap)
    return judged.select("doc_id", F.col("line").alias("paragraph"), F.when(sure, F.col("family")).otherwise("unknown").alias("family"),
                         "probability", "overlap", F.col("paragraph").alias("statement"))


def license_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licence statements of all documents."""
    return find_licenses(spark.read.parquet(f"{source_dir}/documents.parquet"))
