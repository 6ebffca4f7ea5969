"""Catalogue documents that state no language.

A document's language is the last candidate in document order: every
element with ``name="Language"`` (its text before any child element; empty
text means missing) and every ``language`` attribute of a ``Product``
element (present even when empty).  An element's own attribute comes
right after the element.  Documents that are not well-formed XML are kept
apart rather than failing the job.

Parsing is a vectorised per-document helper: a pandas UDF runs a strict
XML parser over each Arrow batch, and Spark does the rest.
"""

from __future__ import annotations

from xml.parsers import expat

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LANGUAGE_NAME = "Language"
PRODUCT = "Product"
LANGUAGE_ATTRIBUTE = "language"


class LanguageReader:
    """Listens to a parser's events and remembers only what the latest candidate said."""

    def __init__(self):
        self.stated = False
        self.awaits_text = False

    def opened(self, tag: str, attributes: dict[str, str]) -> None:
        self.awaits_text = attributes.get("name") == LANGUAGE_NAME
        if self.awaits_text:
            self.stated = False
        if tag == PRODUCT and LANGUAGE_ATTRIBUTE in attributes:
            self.stated, self.awaits_text = True, False

    def text(self, _: str) -> None:
        self.stated = self.stated or self.awaits_text

    def closed(self, _: str) -> None:
        self.awaits_text = False


def language_state(xml: str | None) -> tuple[bool, bool]:
    """(well formed, language missing) of one document.

    The text is already decoded, so an encoding that its header names is
    not applied a second time.
    """
    if xml is None:
        return False, False
    reader, parser = LanguageReader(), expat.ParserCreate("utf-8", namespace_separator=" ")
    parser.StartElementHandler, parser.EndElementHandler = reader.opened, reader.closed
    parser.CharacterDataHandler = reader.text
    try:
        parser.Parse(xml.encode("utf-8"), True)
    except expat.ExpatError:
        return False, False
    return True, not reader.stated


_STATE = T.StructType(
    [T.StructField("well_formed", T.BooleanType()), T.StructField("language_missing", T.BooleanType())]
)


@F.pandas_udf(_STATE)
def _language_state(xml: pd.Series) -> pd.DataFrame:
    states = [language_state(doc) for doc in xml]
    return pd.DataFrame(states, columns=["well_formed", "language_missing"])


def _checked(docs: DataFrame) -> DataFrame:
    return docs.select("*", _language_state(F.col("xml")).alias("_state"))


def documents_without_language(docs: DataFrame) -> DataFrame:
    """Well-formed documents whose language is missing."""
    checked = _checked(docs)
    return checked.filter(F.col("_state.well_formed") & F.col("_state.language_missing")).select("doc_id", "path")


def malformed_documents(docs: DataFrame) -> DataFrame:
    """Documents that are not well-formed XML, set aside."""
    return _checked(docs).filter(~F.col("_state.well_formed")).select("doc_id", "path", "xml")
