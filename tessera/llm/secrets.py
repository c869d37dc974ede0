"""Find secrets in texts by fixed patterns and by how little a dictionary helps to compress them.

The fixed patterns report assigned credentials, cloud access keys and long hexadecimal strings.
A further search takes every long token that stands in a sensitive context and measures the bytes
it adds when it is compressed with zstandard, primed with the words around it and with identifiers
that are common in code. A token that neither explains, byte for byte, is random enough to be a
secret and is reported as kind ``novel``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from .batches import append_columns

# Fixed kinds in the order in which spans with one start are listed; hexadecimal runs and access
# keys carry their least length in the pattern, as a shorter run cannot hold a longer one.
ASSIGN = re.compile(r"(?ai)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
                    r"([A-Za-z0-9+/_.=-]+)")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "novel")
LEAST_VALUE = 6

LEAST_TOKEN = 20
CANDIDATE = re.compile(r"(?!(?<=\\)[nr])[A-Za-z0-9+/_=-]{20,}")
# Between the parts of one secret: a dot, or a line break, be it written as an escape.
JOINT = re.compile(r"\.|(?:\\r)?\\n|[\x20\t\"'+\\]*(?:\r?\n[\x20\t\"'>]*){1,2}")
# The text of a key between its first and last line, and the lines in it.
KEY_BLOCK = re.compile(r"-----BEGIN [A-Z0-9 ]{0,40}KEY[A-Z ]{0,20}-----([^-]+(?:-[^-]+)*)-----END")
KEY_LINE = re.compile(r"(?:\\n|\n)[\x20\t\"'>]*([A-Za-z0-9+/=]+)(?=[\x20\t\"'+]*(?:\\[nr]|[\\\r\n]|\Z))")
# The sign between a name and a long value that is assigned to it without spaces or quotes.
ASSIGNED = re.compile(r"=(?=[A-Za-z0-9+/_-][A-Za-z0-9+/_=-]{19})")
SENSITIVE = re.compile(r"(?ai)secret|token|passw|passphrase|credential|auth|bearer|private|api.?key|"
                       r"access.?key|signature|session|cookie|BEGIN [A-Z ]*KEY")
# Words as they follow each other in joined identifiers; random tokens have few of them.
JOINED_WORD = re.compile(r"[A-Za-z][a-z]{2,}")
CONTEXT_CHARS = 80
AROUND_CHARS = 1_000
# Longer tokens are compressed in pieces, each primed with the others near it: in a short piece only
# matches save bytes, while a long random token also shrinks because it uses few different letters.
PIECE_CHARS = 40
# Words that identifiers in code and configuration are commonly built from.
IDENTIFIERS = (
    "abstract access account action address admin algorithm application argument array attribute "
    "authentication authorization background boolean buffer builder button callback certificate "
    "character client collection column command component configuration connection constant "
    "container content context controller cookie counter credential database datetime default "
    "description destination dictionary directory document element encoding endpoint environment "
    "exception expression extension factory filename function generator handler header hostname "
    "identifier implementation initialize instance integer interface iterator keyword language "
    "library listener location manager message metadata method middleware module namespace network "
    "notification number object operation option package parameter parent password permission "
    "position private process production property protected protocol provider public reference "
    "repository request resource response result secret security selector sequence server service "
    "session settings signature source statement storage string structure template temporary "
    "timestamp token transaction transform undefined update username validation variable version "
    "get set user name order list item value index page total first last time date data file path "
    "node type size text line code test http html json ")
SIGNS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ abcdefghijklmnopqrstuvwxyz 0123456789 ==== ---- ____ ////")
# Pairs of letters in those words and in some German ones. Ordinary long words consist mostly of them,
# random letters do not.
COMPOUNDS = ("schaft geschwindigkeit versicherung gesellschaft pflicht kraft fahrzeug begrenzung zug wahl "
             "durch jahr hohe zwei buch stadt dampf")
PAIRS = frozenset(word[i:i + 2] for word in (IDENTIFIERS + COMPOUNDS).split() for i in range(len(word) - 1))
LEAST_PAIRS = 0.7


def added_bytes(candidate: str, around: str) -> int:
    """Bytes that ``candidate`` adds to zstandard output primed with identifiers and ``around``.

    Upper and lower case count as the same, so that words match inside joined identifiers.
    """
    primer = zstandard.ZstdCompressionDict((IDENTIFIERS + SIGNS + around).lower().encode("utf-8"),
                                           dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    pack = zstandard.ZstdCompressor(level=19, dict_data=primer, write_content_size=False,
                                    write_checksum=False, write_dict_id=False)
    return len(pack.compress(candidate.lower().encode("utf-8"))) - len(pack.compress(b""))


def is_worded(token: str) -> bool:
    """Whether nine tenths of the letters and digits of ``token`` belong to words that read like words."""
    words = JOINED_WORD.findall(token.capitalize() if token.isalpha() and token.isupper() else token)
    if sum(map(len, words)) < 0.9 * sum(map(str.isalnum, token)):
        return False
    pairs = [word[i:i + 2].lower() for word in words for i in range(len(word) - 1)]
    return sum(pair in PAIRS for pair in pairs) >= LEAST_PAIRS * len(pairs)


def is_novel(text: str, start: int, end: int, threshold: float) -> bool:
    """Whether text[start:end] is no number and stays nearly as long when compressed.

    Identifiers are too short for zstandard to save much, so those made up of words are ruled out first.
    """
    candidate = text[start:end]
    if candidate.isdigit() or is_worded(candidate):
        return False
    may_save = (1 - threshold) * len(candidate)
    for at in range(start, end, PIECE_CHARS):
        stop = min(at + PIECE_CHARS, end)
        around = text[max(0, at - AROUND_CHARS):at] + "\n" + text[stop:stop + AROUND_CHARS]
        may_save -= stop - at - added_bytes(text[at:stop], around)
        if may_save < 0:
            return False
    return True


def sensitive_tokens(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of every long token in a sensitive context; an assigned value counts without its
    name, which is part of its context. The context reaches on through tokens joined by dots or line breaks."""
    last, near = 0, False
    for m in CANDIDATE.finditer(text):
        cuts = [m.start(), *(sign.end() for sign in ASSIGNED.finditer(text, *m.span())), m.end()]
        for name, start, end in zip(cuts[:1] + cuts, cuts, cuts[1:]):
            if end - start < LEAST_TOKEN:
                continue
            near = bool(near and JOINT.fullmatch(text, last, start)
                        or SENSITIVE.search(text, max(0, min(name, start - CONTEXT_CHARS)), start))
            last = end
            if near:
                yield start, end


def key_lines(text: str, novel: set[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """(start, end) of all lines of each key that has a line in ``novel``, short and regular ones included."""
    for block in KEY_BLOCK.finditer(text):
        lines = [m.span(1) for m in KEY_LINE.finditer(text, *block.span(1))]
        if not novel.isdisjoint(lines):
            yield from lines


def find_secrets(text: str | None, threshold: float = 0.9) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, by start and then by the order of ``KINDS``.

    Positions are code points, ``end`` exclusive. Spans of different fixed kinds may overlap;
    ``novel`` ones overlap none of them. A null or empty text has no secrets.
    """
    text = text or ""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text)
             if m.end(2) - m.start(2) >= LEAST_VALUE]
    found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    covered = np.zeros(len(text) + 1, bool) if found else None
    for a, b, _ in found:
        covered[a:b] = True
    free = lambda span: covered is None or not covered[slice(*span)].any()
    novel = {span for span in sensitive_tokens(text) if free(span) and is_novel(text, *span, threshold)}
    if novel:
        novel.update(filter(free, key_lines(text, novel)))
    found += [(*span, "novel") for span in novel]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def written(spans: list[tuple[int, int, str]]) -> str:
    """Spans as comma-joined ``kind:start:end``."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def redact(text: str | None, spans: list[tuple[int, int, str]], mark: str) -> str | None:
    """``text`` with each stretch that spans cover replaced by ``mark``; for an assignment only
    the value goes."""
    if not spans:
        return text
    parts, done = [], 0
    for start, end, kind in spans:
        if kind == "assign":
            start = ASSIGN.match(text, start).start(2)
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join(parts) + text[done:]


def scan_secrets(documents: DataFrame, mark: str = "<SECRET>", redacted: bool = True) -> DataFrame:
    """``documents`` with ``secret_spans`` (``kind:start:end``) and, if asked, ``redacted_text``.

    Every row is scanned by itself and in full. Null texts have no spans and stay null. Columns
    with the names of the new ones are replaced.
    """
    def start():
        def scan(texts):
            spans = [find_secrets(text) for text in texts]
            out = [[written(s).split(",") if s else [] for s in spans]]
            return out + ([[redact(t, s, mark) for t, s in zip(texts, spans)]] if redacted else [])
        return scan

    fields = {"secret_spans": "array<string>"} | ({"redacted_text": "string"} if redacted else {})
    return append_columns(documents, ["text"], fields, start)
