"""Read the cells of one sheet of an xlsx workbook (ECMA-376) as strings."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import date, timedelta
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# The ids of the built-in number formats that display a date.
DATE_FORMAT_IDS = frozenset(
    [*range(14, 18), 22, *range(27, 32), *range(34, 37), *range(50, 59)]
)
# The sheet size limits of the xlsx format.
MAX_ROWS, MAX_COLUMNS = 1_048_576, 16_384
# A sheet with more cells than this is read twice instead of being buffered in memory.
MAX_HELD_CELLS = 500_000

# Exceptions raised by a corrupt archive and by malformed parts, respectively.
_BAD_ARCHIVE = (zipfile.BadZipFile, zlib.error, EOFError, OSError, RuntimeError)
_BAD_CONTENT = (ElementTree.ParseError, LookupError, ValueError)

Row = tuple[int, dict[int, str]]


class Sheet(NamedTuple):
    """A parsed sheet. ``rows`` yields each non-empty row's 1-based number and its non-empty cells by 0-based column."""

    width: int
    header_width: int
    rows: Iterator[Row]


class InvalidWorkbookError(Exception):
    """Raised when the bytes are not a complete, valid xlsx workbook."""


def open_sheet(content: bytes, sheet_name: str) -> Sheet | None:
    """Open and fully validate a sheet of any size. Return None if the sheet does not exist.

    Text is returned verbatim, date-formatted numbers as yyyy-MM-dd, and other numbers as stored.
    """
    try:
        return _Workbook(zipfile.ZipFile(io.BytesIO(content))).sheet(sheet_name)
    except _BAD_ARCHIVE + _BAD_CONTENT as error:
        raise InvalidWorkbookError(f"{type(error).__name__}: {error}") from error


class _Workbook:
    def __init__(self, archive: zipfile.ZipFile):
        self.archive = archive
        self.index = self._part("workbook.xml")
        self.links = [rel.attrib for rel in self._part("_rels/workbook.xml.rels")]
        self.counts_from_1904 = any(
            p.get("date1904") in ("1", "true")
            for p in self.index.iterfind("{*}workbookPr")
        )
        self.strings = [
            _parse_string_item(item)
            for part in self._targets("sharedStrings")
            for item in self._elements(part, "si")
        ]
        self.date_styles = {
            style
            for part in self._targets("styles")
            for style in _find_date_styles(self._part(part))
        }

    def sheet(self, name: str) -> Sheet | None:
        sheet_element = next(
            (
                s
                for s in self.index.iterfind("{*}sheets/{*}sheet")
                if s.get("name") == name
            ),
            None,
        )
        if sheet_element is None:
            return None
        rel_id = {
            key.rpartition("}")[2]: value for key, value in sheet_element.items()
        }["id"]
        part = {rel["Id"]: rel["Target"] for rel in self.links}[rel_id]

        buffered_rows = []
        width = 0
        header_width = 0
        n_cells = 0
        for row_number, cells in self._rows(part):
            width = max(width, max(cells) + 1)
            n_cells = n_cells + len(cells)
            header_width = max(cells) + 1 if row_number == 1 else header_width
            if n_cells <= MAX_HELD_CELLS:
                buffered_rows.append((row_number, cells))
        return Sheet(
            width,
            header_width,
            iter(buffered_rows) if n_cells <= MAX_HELD_CELLS else self._rows(part),
        )

    def _rows(self, part: str) -> Iterator[Row]:
        row_number, seen = 0, set()
        for row in self._elements(part, "row"):
            row_number = int(row.get("r", row_number + 1))
            cells = dict(self._cells(row))
            if (
                not 0 < row_number <= MAX_ROWS
                or max(cells, default=0) >= MAX_COLUMNS
                or row_number in seen
            ):
                raise ValueError(
                    f"row {row_number} is repeated or reaches outside the sheet"
                )
            if cells:
                seen.add(row_number)
                yield row_number, cells

    def _cells(self, row: Element) -> Iterator[tuple[int, str]]:
        namespace = row.tag.removesuffix("row")
        column = -1
        for cell in row.findall(namespace + "c"):
            address = cell.get("r")
            column = (
                _column_index(address.rstrip("0123456789")) if address else column + 1
            )
            if text := self._value(cell, namespace):
                yield column, text

    def _value(self, cell: Element, namespace: str) -> str | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(namespace + "v")
        if cell_type == "inlineStr":
            return "".join(map(_parse_string_item, cell.findall(namespace + "is")))
        if not raw_value:
            return None
        if cell_type == "s":
            return self.strings[int(raw_value)]
        if cell_type == "b":
            return "TRUE" if raw_value == "1" else "FALSE"
        if cell_type == "d":
            return raw_value.partition("T")[0]
        if cell_type == "n" and int(cell.get("s", 0)) in self.date_styles:
            return _format_serial_date(raw_value, self.counts_from_1904)
        return raw_value

    def _targets(self, kind: str) -> list[str]:
        return [rel["Target"] for rel in self.links if rel["Type"].endswith("/" + kind)]

    def _open(self, target: str):
        return self.archive.open(
            posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")
        )

    def _part(self, target: str) -> Element:
        with self._open(target) as stream:
            return ElementTree.parse(stream).getroot()

    def _elements(self, target: str, tag: str) -> Iterator[Element]:
        """Stream the matching elements of a large XML part, clearing each after use to free memory."""
        with self._open(target) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag.endswith("}" + tag):
                    yield element
                    element.clear()


def _parse_string_item(item: Element) -> str:
    """Return the text of a plain or rich-text string item, excluding phonetic guides."""
    namespace = item.tag[: item.tag.index("}") + 1]
    return "".join(
        part.findtext(namespace + "t", "")
        for part in [item, *item.findall(namespace + "r")]
    )


def _find_date_styles(styles: Element) -> Iterator[int]:
    is_date_format = dict.fromkeys(DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        placeholders = re.sub(
            r'"[^"]*"|\[[^\]]*\]|[\\_*].', "", custom_format.get("formatCode", "")
        )
        is_date_format[int(custom_format.attrib["numFmtId"])] = bool(
            re.search("[dy]|mmm", placeholders, re.IGNORECASE)
        )
    for style_idx, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf")):
        if is_date_format.get(int(style.get("numFmtId", 0))):
            yield style_idx


def _format_serial_date(serial: str, uses_1904_epoch: bool) -> str:
    """Format an Excel serial date as yyyy-MM-dd, or return it unchanged if it is not a valid date."""
    try:
        days = int(float(serial))
        # The 1900 date system includes the nonexistent 29 February 1900.
        epoch = (
            date(1904, 1, 1)
            if uses_1904_epoch
            else date(1899, 12, 31 if days < 60 else 30)
        )
        return (epoch + timedelta(days)).isoformat() if days >= 0 else serial
    except (OverflowError, ValueError):
        return serial


def _column_index(letters: str) -> int:
    column_number = 0
    for letter in letters:
        column_number = (
            column_number * 26 + "ABCDEFGHIJKLMNOPQRSTUVWXYZ".index(letter) + 1
        )
    return column_number - 1
