"""Read and write WARC 1.1 records in ``.warc.zst`` files, per the IIPC Zstandard specification.

A file starts with a skippable frame containing a compression dictionary. Each record follows in
its own frame to allow random access, and the dictionary lets even small records compress well.
"""

from collections.abc import Iterator, Mapping
from io import BufferedReader

import zstandard

_WORD_BYTES = 4
_DICTIONARY_MAGIC = 0x184D2A5D.to_bytes(_WORD_BYTES, "little")
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 32 << 10


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting None fields. Fields must not contain line breaks."""
    all_fields = {**fields, "Content-Length": len(block)}
    header = "".join(
        f"{name}: {value}\r\n"
        for name, value in all_fields.items()
        if value is not None
    )
    return b"".join([f"WARC/1.1\r\n{header}\r\n".encode(), block, _BLANK_LINE])


def train_dictionary(records: list[bytes], max_bytes: int) -> bytes:
    """Train a dictionary of at most ``max_bytes``; return empty bytes if given too few records."""
    try:
        return zstandard.train_dictionary(max_bytes, records, k=1024, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that starts a file, or empty bytes if there is no dictionary."""
    size = len(dictionary).to_bytes(_WORD_BYTES, "little")
    return _DICTIONARY_MAGIC + size + dictionary if dictionary else b""


def create_record_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """Create a compressor that writes the size, checksum and dictionary ID the spec requires."""
    dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        level=level, dict_data=dict_data, write_checksum=True
    )


def _read_dictionary(file: BufferedReader) -> zstandard.ZstdCompressionDict | None:
    if not file.peek(_WORD_BYTES).startswith(_DICTIONARY_MAGIC):
        return None
    file.read(_WORD_BYTES)
    dictionary = file.read(int.from_bytes(file.read(_WORD_BYTES), "little"))
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdCompressionDict(dictionary)


def _iter_frames(file: BufferedReader) -> Iterator[bytes]:
    """Yield each decompressed frame. A stream reader would not detect a truncated last frame."""
    decompressor = zstandard.ZstdDecompressor(dict_data=_read_dictionary(file))
    unused = b""
    while data := unused or file.read(_READ_BYTES):
        frame = decompressor.decompressobj()
        chunks = [frame.decompress(data)]
        while not frame.eof:
            if not (data := file.read(_READ_BYTES)):
                raise ValueError("the archive's last frame is cut off")
            chunks.append(frame.decompress(data))
        unused = frame.unused_data
        yield b"".join(chunks)


def _fields(header: bytes) -> dict[str, str]:
    version, *lines = header.decode(errors="replace").split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError(f"expected a WARC record, found {version[:40]!r}")
    split_lines = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in split_lines}


def read_records(file: BufferedReader) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    buffer = bytearray()
    for frame in _iter_frames(file):
        buffer += frame
        while (header_end := buffer.find(_BLANK_LINE)) >= 0:
            fields = _fields(buffer[:header_end])
            start = header_end + len(_BLANK_LINE)
            end = start + int(fields["content-length"])
            if len(buffer) < end + len(_BLANK_LINE):
                break
            yield fields, bytes(buffer[start:end])
            del buffer[: end + len(_BLANK_LINE)]
    if buffer:
        raise ValueError("the archive's last record is cut off")
