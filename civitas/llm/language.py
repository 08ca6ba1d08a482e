"""Language identification from the text and from what is declared about it.

The text gives a likelihood per language: byte trigrams, counted over all labelled
texts.  The declared markup language and the address (a country's suffix or a
language folder) each multiply the odds of the language they name by how often
such declarations are right.  The prior is the mix of languages of the host,
smoothed towards that of its registered domain and that towards the whole
corpus, from counts by host.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.tokens import text_buffer, text_slices
from civitas.llm.urls import registered_domain, url_host, url_path
from civitas.session import run_dir
from civitas.sources.sinks import write_and_read

BUCKETS = 1 << 15
#: Suffixes that speak for a language.
SUFFIX_LANGUAGES = {"de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "ar": "es", "uk": "en", "us": "en", "au": "en", "ie": "en",
                    "it": "it", "pt": "pt", "br": "pt", "nl": "nl", "pl": "pl", "se": "sv", "dk": "da", "fi": "fi", "cz": "cs", "jp": "ja", "cn": "zh", "kr": "ko", "ru": "ru"}


def _trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every byte trigram of a column and each row's range of them; case, digits and spacing are ignored."""
    data, rows = text_buffer(column)
    table = np.arange(256, dtype=np.uint32)
    table[65:91] += 32
    table[:65] = 32
    codes = table[data]
    if len(codes) < 3:
        return np.zeros(0, np.int64), np.zeros(len(rows), np.int64)
    grams = ((codes[:-2] * 0x9E3779B1 + codes[1:-1] * 0x85EBCA6B + codes[2:] * 0xC2B2AE35) >> 17).astype(np.int64)  # 32-bit arithmetic leaves 15 bits
    inside = np.ones(len(grams), bool)
    for back in (1, 2):  # no trigram crosses from row to row
        edge = rows[1:-1] - back
        inside[edge[(edge >= 0) & (edge < len(grams))]] = False
    blank = (codes[:-2] == 32) & (codes[1:-1] == 32)
    kept = np.flatnonzero(inside & ~blank)
    return grams[kept], np.searchsorted(kept, rows)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in text_slices(batch):
            grams, rows = _trigrams(part.column("text"))
            languages = part.column("lang").to_pylist()
            names = sorted(set(languages))
            of = np.repeat([names.index(x) for x in languages], np.diff(rows))
            for i, name in enumerate(names):
                counts.setdefault(name, np.zeros(BUCKETS, np.int64))
                counts[name] += np.bincount(grams[of == i], minlength=BUCKETS)
    for name, count in counts.items():
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(count[used])], names=["lang", "bucket", "n"])


def train_profiles(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities by bucket, from all of ``labelled`` (``text, lang``).

    Rows with a null label or text are left out.  Buckets and languages are few, so
    the counts that reach the driver don't grow with the corpus.
    """
    counts = (labelled.where("lang is not null and text is not null").select("text", F.lower(F.trim("lang")).alias("lang"))
              .mapInArrow(_counted, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(counts["lang"].to_pylist()))
    table = np.full((BUCKETS, len(names)), 0.5)
    table[counts["bucket"].to_numpy(), [names.index(x) for x in counts["lang"].to_pylist()]] += counts["n"].to_numpy()
    return names, np.log(table / table.sum(0))


def least_fits(profiles: np.ndarray, n_grams: np.ndarray) -> np.ndarray:
    """The log-likelihood below which a text of so many trigrams isn't in a language, by text and language.

    Per trigram, labelled texts have a typical value, and trigrams that none of them
    has have the lowest one.  The limit for long texts is halfway; it falls towards
    the lowest value for short ones, whose few trigrams can all be rare.
    """
    lowest = profiles.min(0)
    seen = np.exp(profiles) - np.exp(lowest) + 1e-12  # shares without what unseen trigrams are given
    typical = (seen * profiles).sum(0) / seen.sum(0)
    n = n_grams[:, None]
    return n * lowest + (n - np.sqrt(n)) / 2 * (typical - lowest) - 1e-6 * (n + 1)  # less what rounding may take


def _scored(names: list[str], profiles: np.ndarray, weight: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                grams, rows = _trigrams(part.column("text"))
                fits = np.zeros((part.num_rows, len(names)))
                for i in range(len(names)):
                    sums = np.concatenate(([0.0], np.cumsum(profiles[:, i][grams])))
                    fits[:, i] = sums[rows[1:]] - sums[rows[:-1]]
                n = np.diff(rows)
                known = fits >= least_fits(profiles, n) if names else fits > 0
                fits = weight * (fits - fits.max(1, keepdims=True)) if names else fits
                ends = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * len(names))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in part.schema.names if c != "text"), pa.array(n),
                     pa.ListArray.from_arrays(ends, pa.array(fits.ravel())), pa.ListArray.from_arrays(ends, pa.array(known.ravel()))],
                    names=[*(c for c in part.schema.names if c != "text"), "n_grams", "fits", "known"])
    return run


def address_language(url: Column) -> Column:
    """The language that a folder such as ``/de/`` or the country's suffix of an address names, or null."""
    folder = F.regexp_extract(url_path(url), r"^/([a-z]{2})(/|$)", 1)
    suffix = F.regexp_extract(url_host(url), r"\.([a-z]{2})(:[0-9]*)?$", 1)
    by_suffix = F.create_map(*(F.lit(x) for pair in SUFFIX_LANGUAGES.items() for x in pair))
    return F.when(folder != "", folder).otherwise(F.try_element_at(by_suffix, suffix))


def identify_languages(texts: DataFrame, names: list[str], profiles: np.ndarray, trust: float = 0.9, strength: float = 20.0,
                       least_grams: int = 3, gram_weight: float = 0.2) -> DataFrame:
    """The most probable language of each text and whether it is accepted.

    ``texts`` has ``text, declared, addressed, host`` and any further columns,
    which are returned with ``language``, ``probability`` and ``accepted``.
    ``trust`` is how often a declaration is right, ``strength`` the number of texts
    that the wider level counts for in a host's prior, and ``gram_weight`` discounts
    trigrams, which depend on one another.  A text is rejected if it has fewer than
    ``least_grams`` trigrams, if they don't look like the language found (random
    letters, encoded data, a language without labels) or if no language is known.
    Nulls give no evidence.
    """
    spark = texts.sparkSession
    kept = [c for c in texts.columns if c not in ("text", "declared", "addressed", "host")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema if f.name != "text")
    fitted = write_and_read(texts.mapInArrow(_scored(names, profiles, gram_weight), f"{schema}, n_grams long, fits array<double>, known array<boolean>"), run_dir(spark, "language"))
    if not names:
        return fitted.select(*kept, F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("probability"), F.lit(False).alias("accepted"))
    # Each text counts for the language its own words fit best
    fitted = fitted.withColumn("domain", registered_domain(F.col("host")))
    best = (F.array_position("fits", F.array_max("fits")) - 1).cast("int")
    seen = fitted.where(F.col("n_grams") >= least_grams).groupBy("host", "domain").agg(*(F.sum((best == i).cast("double")).alias(f"n{i}") for i in range(len(names))))
    totals = seen.agg(*(F.coalesce(F.sum(f"n{i}"), F.lit(0.0)) for i in range(len(names)))).first()
    overall = [(n + 1) / (sum(totals) + len(names)) for n in totals]

    def mix(counts: list[Column], wider: list[Column]) -> Column:
        size = sum(counts[1:], counts[0]) + strength
        return F.array(*((n + strength * w) / size for n, w in zip(counts, wider, strict=True)))

    columns = [F.col(f"n{i}") for i in range(len(names))]
    domains = seen.groupBy("domain").agg(*(F.sum(f"n{i}").alias(f"n{i}") for i in range(len(names)))).select("domain", mix(columns, [F.lit(x) for x in overall]).alias("wider"))
    hosts = seen.join(domains, "domain").select("host", mix(columns, [F.col("wider")[i] for i in range(len(names))]).alias("prior"))
    wrong = (1 - trust) / max(1, len(names) - 1)
    odds = float(np.log(trust / wrong)) if wrong else 0.0
    prior = F.coalesce("prior", F.array(*map(F.lit, overall)))
    says = lambda column, name: F.when(F.lower(F.regexp_extract(column, "^[A-Za-z]+", 0)) == name, odds).otherwise(0.0)
    scores = F.array(*(F.col("fits")[i] + F.log(prior[i]) + says("declared", n) + says("addressed", n) for i, n in enumerate(names)))
    judged = fitted.join(hosts, "host", "left").withColumn("scores", scores).withColumn("top", F.array_max("scores"))
    total = F.aggregate("scores", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("top")))
    place = (F.array_position("scores", F.col("top")) - 1).cast("int")
    language = F.array(*map(F.lit, names))[place]
    accepted = (F.col("n_grams") >= least_grams) & F.col("known")[place]
    return judged.select(*kept, F.when(accepted, language).alias("language"), (1 / total).alias("probability"), accepted.alias("accepted"))


def _documents(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.lit(None).cast("long").alias("page_id"), "text", F.col("lang").alias("declared"),
                       F.lit(None).cast("string").alias("addressed"), F.col("source").alias("host"))


def _pages(pages: DataFrame) -> DataFrame:
    markup = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>|&[#a-z0-9]+;", " ")
    return pages.select(F.lit(None).cast("long").alias("doc_id"), F.col("page_id").cast("long"), markup.alias("text"),
                        F.nullif(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1), F.lit("")).alias("declared"),
                        address_language(F.col("url")).alias("addressed"), F.nullif(url_host(F.col("url")), F.lit("")).alias("host"))


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document (``doc_id``) and every web page (``page_id``)."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return identify_languages(_documents(docs).union(_pages(spark.read.parquet(f"{source_dir}/pages.parquet"))), *train_profiles(docs))


def with_known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose language can be told; their ``lang`` becomes the language found."""
    found = identify_languages(_documents(docs), *train_profiles(docs)).where("accepted")
    found = found.groupBy("doc_id").agg(F.min("language").alias("found language"))
    return docs.join(found, "doc_id").withColumn("lang", F.col("found language")).select(*docs.columns)
