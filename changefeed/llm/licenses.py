"""License scans by canonical digest: which documents are, as a whole, the text of a known license.

A text is brought to canonical form (no copyright notices, lower case, no punctuation, one spelling for equivalent
words), digested, and joined to the digests of known licenses.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.llm.license_digests import LICENSE_DIGESTS, LINE_DIGESTS
from changefeed.session import ship_package
from changefeed.sources.tables import read_table

# A copyright mark with a year, a placeholder or a second mark, or with a name at the start of a paragraph, up to the words that open a license or a blank line.
# It does not depend on where lines wrap.
NOTICE = re.compile(
    r"(?:(?:\A|(?<=\w)(?=\W*?\n[ \t\r]*\n))\W*copyright\s+(?!licen|holder|owner|notice|law|interest|act\b|and\b|or\b|in\b|is\b)(?=\w)"
    r"|(?:\bcopyright\b|\bcopr\.|\(c\)|©)[\s:,]*(?:(?:\(c\)|©|\bcopyright\b)[\s:,]*|(?=[^\w\s]?\d{4}\b|[<\[{])))"
    r"(?:(?!\n[ \t\r]*\n|\b(?:permission|redistribution|everyone|licensed|this|you may)\s"
    r"|\bthe\s+(?:licen[cs]e|software|program|above|following)\b).)*", re.IGNORECASE | re.DOTALL)
RESERVED = re.compile(r"\ball\s+rights\s+reserved\b", re.IGNORECASE)
# Lines left out of the texts behind LINE_DIGESTS.
COPYRIGHT_LINE = re.compile(r"^[^\w\n]*(?:copyright\b|copr\.|\(c\)|©)(?:\W|\d|.*\b\d{4}\b|.*all rights reserved).*$"
                            r"|^[^\w\n]*all rights reserved[^\w\n]*$", re.IGNORECASE | re.MULTILINE)
WORD = re.compile(r"\w+")

# Spellings that license texts use for one another.
SAME_WORD = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "analyse": "analyze", "artefact": "artifact",
    "authorisation": "authorization", "authorised": "authorized", "calibre": "caliber", "cancelled": "canceled",
    "catalogue": "catalog", "categorise": "categorize", "centre": "center", "emphasised": "emphasized",
    "favour": "favor", "favourite": "favorite", "fulfil": "fulfill", "fulfilment": "fulfillment", "https": "http",
    "initialise": "initialize", "judgement": "judgment", "labelling": "labeling", "labour": "labor",
    "licence": "license", "licences": "licenses", "licenced": "licensed", "maximise": "maximize",
    "modelled": "modeled", "modelling": "modeling", "offence": "offense", "optimise": "optimize",
    "organisation": "organization", "organise": "organize", "owner": "holder", "owners": "holders",
    "practise": "practice", "programme": "program", "realise": "realize", "recognise": "recognize",
    "signalling": "signaling", "utilisation": "utilization", "whilst": "while", "wilful": "wilfull",
}

# BSD licenses name their holder in the text, and number their conditions or not.
BSD_GRANT = "redistribution and use in source and binary forms"
BSD_HOLDERS = [(re.compile(pattern), spelling) for pattern, spelling in (
    (r"\b[1-4] (?=redistributions |neither |the names? |all advertising )", ""),
    (r"\b(?:neither )?the names? of (?:\w+ ){1,20}?(?:nor|or) the names? of (?:\w+ ){1,12}?(?=may be used)",
     "neither the name of the holder nor the names of its contributors "),
    (r"\bsoftware is provided by (?:\w+ ){1,20}?as is\b", "software is provided by the holder as is"),
    (r"\bin no event shall (?:\w+ ){1,20}?be liable\b", "in no event shall the holder be liable"),
)]


def spelled(text: str) -> str:
    """The words of a text in one spelling, joined by one space."""
    return " ".join([SAME_WORD.get(w, w) for w in WORD.findall(text.lower())])


def canonical(text: str) -> str:
    """The words of a text that identify a license, joined by one space."""
    form = spelled(RESERVED.sub(" ", NOTICE.sub(" ", text)))
    if BSD_GRANT in form:
        for pattern, spelling in BSD_HOLDERS:
            form = pattern.sub(spelling, form)
    return form


def hashed(form: str) -> str:
    return hashlib.sha256(form.encode("utf-8", "replace")).hexdigest()


def digest(text: str | None) -> str | None:
    """Hex SHA-256 of the canonical form; null for a text without words.

    A text in ``LINE_DIGESTS`` has the digest that stands there, of its words without copyright lines.
    """
    form = canonical(text) if text else ""
    if form and (by_line := hashed(spelled(COPYRIGHT_LINE.sub("", text)))) in LINE_DIGESTS:
        return by_line
    return hashed(form) if form else None


def canonical_digest(text: Column, spark: SparkSession) -> Column:
    """``digest`` of a column of texts."""
    ship_package(spark)

    @F.pandas_udf("string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([digest(text) for text in batch], dtype=object)

    return digests(text)


def known_licenses(spark: SparkSession) -> DataFrame:
    """``(digest, license_id)`` of the licenses that this library knows."""
    return spark.createDataFrame(list((LICENSE_DIGESTS | LINE_DIGESTS).items()), "digest string, license_id string")


def license_texts(texts: DataFrame, license_id: str = "license_id", text: str = "text") -> DataFrame:
    """``(digest, license_id)`` of a table of license texts, to scan for others than the known ones."""
    digests = texts.select(canonical_digest(F.col(text), texts.sparkSession).alias("digest"), F.col(license_id).alias("license_id"))
    return digests.where("digest IS NOT NULL").groupBy("digest").agg(F.min("license_id").alias("license_id"))


def find_licenses(docs: DataFrame, licenses: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, digest, license_id)`` per row of ``docs``; ``license_id`` is null unless the whole text is a license.

    ``licenses`` has one row per digest. Texts without words have a null digest.
    """
    found = docs.select(F.col(doc_id).alias("doc_id"), canonical_digest(F.col(text), docs.sparkSession).alias("digest"))
    return found.join(licenses, "digest", "left").select("doc_id", "digest", "license_id")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``: the digest of its whole text and the known license that it is, if any."""
    return find_licenses(read_table(spark, tables_dir, "documents"), known_licenses(spark))
