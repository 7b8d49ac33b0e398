"""Read a gzip member of any size as a seekable stream, up to any corruption or truncation."""

from __future__ import annotations

import io
import zlib
from typing import BinaryIO

PAGE_BYTES = 8 * 1024 * 1024
_CHUNK_BYTES = 16 * 1024


def _inflate_page(archive: BinaryIO, decompressor) -> tuple[bytearray, str | None]:
    """Decompress the next page, returning its content and an error message or None."""
    page = bytearray()
    while len(page) < PAGE_BYTES and not decompressor.eof:
        chunk = decompressor.unconsumed_tail or archive.read(_CHUNK_BYTES)
        try:
            content = decompressor.decompress(chunk, PAGE_BYTES - len(page))
        except zlib.error:
            return page, "corrupt gzip member"
        if not (chunk or content):
            return page, "truncated gzip member"
        page += content
    return page, None


class GzipMember(io.RawIOBase):
    """A seekable reader for the member at an archive's current position, with a two-page cache.

    The member is decompressed once to validate it. The decompressor state (about 40 KB) is saved
    at the start of each page, so any page can be decompressed again independently.

    Attributes:
        start, end: The byte range of the archive that was decompressed.
        damage: An error message if the member is corrupt or truncated, otherwise None.
    """

    def __init__(self, archive: BinaryIO):
        self.start, self.damage = archive.tell(), None
        self._archive = archive
        self._page_starts = []
        self._size = 0
        self._position = 0
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        while not (decompressor.eof or self.damage):
            self._page_starts.append((archive.tell(), decompressor.copy()))
            page, self.damage = _inflate_page(archive, decompressor)
            self._size += len(page)
        self._held = {len(self._page_starts) - 1: page}
        self.end = archive.tell() - len(decompressor.unused_data)

    def _page(self, page_index: int) -> bytearray:
        if page_index not in self._held:
            position, decompressor = self._page_starts[page_index]
            self._archive.seek(position)
            self._held = dict([self._held.popitem()])
            self._held[page_index], _ = _inflate_page(
                self._archive, decompressor.copy()
            )
        return self._held[page_index]

    def readinto(self, buffer) -> int:
        if self._position >= self._size:
            return 0
        page_index, offset = divmod(self._position, PAGE_BYTES)
        content = self._page(page_index)[offset : offset + len(buffer)]
        buffer[: len(content)] = content
        self._position += len(content)
        return len(content)

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        origins = {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}
        self._position = origins[whence] + offset
        return self._position

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True
