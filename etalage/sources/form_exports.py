"""Read CSV exports from the questionnaire's two hosted versions into one typed table of responses.

The spreadsheet version uses question texts as column headers and labels as choice values. The coded version uses
field names and lower-case codes.
"""

import re
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    transform,
    try_element_at,
)
from pyspark.sql.types import ArrayType, StructField

from etalage import schemas
from etalage.functions.text import empty_to_null
from etalage.operators.export_records import extract_csv_columns
from etalage.operators.questionnaire import Question


@dataclass(frozen=True)
class Dialect:
    """The export format of one hosted version. Fields missing from ``headers`` use their name as the header.

    Multi-select values are joined by ``tick_separator``; within a value, a backslash escapes the next character.
    """

    origin: str
    tick_separator: str
    uses_codes: bool
    headers: Mapping[str, str] = field(default_factory=dict)

    def header(self, field_name: str) -> str:
        """Return the CSV header for a response field."""
        return self.headers.get(field_name, field_name)

    def spellings(self, choices: Sequence[str]) -> dict[str, str]:
        """Map each choice label to its exported value."""
        return (
            build_choice_codes(choices)
            if self.uses_codes
            else dict(zip(choices, choices))
        )


CODED_DIALECT = Dialect("coded", " ", uses_codes=True)


def build_sheet_dialect(question_texts: Mapping[str, str]) -> Dialect:
    """Build the spreadsheet dialect from a mapping of field names to question texts."""
    if len(set(question_texts.values())) < len(question_texts):
        raise ValueError(
            "two questions have the same text, so their columns can't be told apart"
        )
    return Dialect("sheet", ", ", uses_codes=False, headers=question_texts)


def build_choice_codes(choices: Sequence[str]) -> dict[str, str]:
    """Map each label to a lower-case ASCII slug such as 'peut_etre', appending '_' to resolve collisions."""
    codes: dict[str, str] = {}
    for label in choices:
        normalized = (
            unicodedata.normalize("NFKD", label)
            .encode("ascii", "ignore")
            .decode()
            .lower()
        )
        code = "_".join(re.findall("[a-z0-9]+", normalized))
        while not code or code in codes.values():
            code += "_"
        codes[label] = code
    return codes


def map_values(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``text`` in ``mapping``, leaving unmapped values unchanged."""
    if not mapping:
        return text
    return coalesce(
        try_element_at(
            map_from_arrays(lit([*mapping]), lit([*mapping.values()])), text
        ),
        text,
    )


def read_form_exports(
    exports: Sequence[tuple[Dialect, DataFrame]], form: Sequence[Question]
) -> DataFrame:
    """Parse each dialect's CSV files (``file_path``, ``file_bytes``) into responses tagged with their ``origin``.

    Columns are matched by header, in any order. Missing columns, empty fields and values that fail to cast become
    null. Choices not defined in ``form`` are left unchanged so that intake validation can flag them.
    """
    choices = {question.field_name: question.choices or [] for question in form}

    def parse_responses(dialect: Dialect, files: DataFrame) -> DataFrame:
        raw_responses = extract_csv_columns(
            files, {name: dialect.header(name) for name in schemas.RESPONSES.names}
        )
        answers = [
            _parse_column(column, dialect, choices.get(column.name, []))
            for column in schemas.RESPONSES
        ]
        return raw_responses.select(*answers, lit(dialect.origin).alias("origin"))

    return reduce(DataFrame.union, [parse_responses(*export) for export in exports])


def _parse_column(
    column: StructField, dialect: Dialect, choices: Sequence[str]
) -> Column:
    text = empty_to_null(col(column.name))
    labels = {
        raw_value: label for label, raw_value in dialect.spellings(choices).items()
    }
    if isinstance(column.dataType, ArrayType):
        selections = _split_multi_select(text, dialect.tick_separator, labels)
        return transform(
            selections, lambda selection: map_values(selection, labels)
        ).alias(column.name)
    return map_values(text, labels).try_cast(column.dataType).alias(column.name)


def _split_multi_select(text: Column, separator: str, choices: Sequence[str]) -> Column:
    """Split on ``separator``, except inside a known choice, because hosted forms don't escape it."""
    choice_patterns = [
        re.escape(choice)
        for choice in sorted(choices, key=len, reverse=True)
        if separator in choice
    ]
    selection_pattern = "|".join([*choice_patterns, rf"(?:\\.|(?!{separator}).)*+"])
    matches = regexp_extract_all(
        concat(text, lit(separator)), lit(f"(?s)({selection_pattern}){separator}")
    )
    return transform(
        matches, lambda raw_value: regexp_replace(raw_value, r"(?s)\\(.)", "$1")
    )
