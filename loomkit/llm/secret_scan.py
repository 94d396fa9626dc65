"""Secrets in whole texts: credential patterns, and strings near sensitive
words that compression cannot explain.

Every candidate is measured by the bytes that it adds to a zstandard frame
whose dictionary holds common identifiers, long words and the text around it. Ordinary
names and words repeat what the dictionary has and add little; keys do not.
Matches of the credential patterns are always reported; other candidates
only when they are nearly incompressible.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from loomkit.llm.workers import map_texts, text_slices

# Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "novel")
VALUE = "[A-Za-z0-9+/_.=-]"
ASSIGN = re.compile(rf"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?({VALUE}+)",
                    re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
HEX = re.compile("[0-9a-f]{24,}")
SENSITIVE = ("passphrase", "credential", "bearer", "authorization", "private", "signature",
             "secret", "passw", "token", "key", "pwd")
# Strings of 16 or more characters count when they start closely after a sensitive word;
# an equals sign ends a name before the string or pads its end.
LONG = re.compile("[A-Za-z0-9+/_.-]{16,}={0,2}")
NEARBY = re.compile(rf"(?:{'|'.join(SENSITIVE)})[^\n]{{0,24}}\Z", re.IGNORECASE | re.ASCII)
REACH = 24 + max(map(len, SENSITIVE))
IDENTIFIERS = (
    "access account address admin api application array async authorization auth base64 bearer "
    "boolean buffer bytes cache callback certificate class client cloud code config connection "
    "const content context cookie credential data database default delete description device "
    "digest document domain email enable encoding endpoint environment error example export "
    "false field file filter format function github handler hash header host http https id "
    "image import index input instance integer interface internal json key label language "
    "length license list local location login manager message method model module name null "
    "number object option output package parameter params parse passphrase password path "
    "pattern permission policy private process production project property protocol provider "
    "public query random read record reference region release remote request require resource "
    "response result return role schema script search secret security select server service "
    "session settings signature source staging standard start state static status storage "
    "string style system table target template test text time timeout title token true type "
    "undefined update upload url user username uuid value variable version view window write www"
).encode()
# Long words of prose; without them they would look like random letters.
LONG_WORDS = (
    "accountabilities acknowledgements administratively anthropological appropriateness "
    "archaeologically authentication autobiographical bioavailability biodegradability "
    "characteristically characterization chronologically circumstantially commercialization "
    "compartmentalized comprehensiveness confidentiality congratulations constitutionality "
    "conceptualization counterintuitive counterproductive cryptographically cryptocurrencies "
    "decentralization democratization differentiation disadvantageous discontinuation "
    "disproportionately electromagnetic enthusiastically entrepreneurship environmentalists "
    "environmentally experimentation extraordinarily fundamentalists heterogeneity "
    "implementation incompatibility inconsistencies indistinguishable industrialization "
    "infrastructures institutionalized instrumentation interchangeability interconnectedness "
    "interdependencies interdisciplinary intergovernmental internationalization "
    "interoperability interrelationships jurisdictional knowledgeable manufacturability "
    "microorganisms misinterpretation misrepresentation misunderstandings multidimensional "
    "multidisciplinary multiculturalism nanotechnologies nationalization neurotransmitters "
    "notwithstanding organizationally parameterization pharmaceuticals phenomenological "
    "philosophically photosynthesis predetermination professionalization programmatically "
    "psychologically rationalization recommendations reconfiguration reconsideration "
    "rehabilitation reimplementation representatives responsibilities responsiveness "
    "straightforwardly superconductivity sustainability synchronization technologically "
    "telecommunications temperatures thermodynamically transcontinental transformational "
    "transportation troubleshooting trustworthiness unconstitutional uncharacteristically "
    "underrepresented understandable unpredictability vulnerabilities Krankenversicherung "
    "Rentenversicherung Verantwortlichkeiten Geschwindigkeiten Datenschutzerklaerung "
    "Lebensversicherung Unternehmensberatung Zusammenarbeit Wissenschaftler "
    "Sicherheitseinstellungen Informationsverarbeitung constitutionnelle gouvernementales "
    "internationales professionnellement investissements responsabilidades caracteristicas "
    "administraciones telecomunicaciones independientemente"
).encode()
CONTEXT = 400  # characters on each side that prime the dictionary
# From 64 characters on, zstandard also shortens each character of a small alphabet,
# and a random key would look compressible.
PIECE = 63
INCOMPRESSIBLE = 0.85  # of a candidate's bytes


def added_bytes(text: str, start: int, end: int) -> int:
    """Bytes that ``text[start:end]`` adds to a frame primed with the
    identifiers, long words and the text around it. Long strings add up the bytes of
    even pieces."""
    pieces = -(-(end - start) // PIECE)
    if pieces > 1:
        cuts = [start + (end - start) * i // pieces for i in range(pieces + 1)]
        return sum(map(added_bytes, [text] * pieces, cuts, cuts[1:]))
    # Other copies of the string would explain it, also those that the context cuts.
    own = text[start:end].strip("./_+=-") or text[start:end]
    reach, blank = CONTEXT + end - start, " " * len(own)
    before = text[max(0, start - reach):start].replace(own, blank)[-CONTEXT:]
    around = f"{before} {text[end:end + reach].replace(own, blank)[:CONTEXT]}".encode()
    primed = zstandard.ZstdCompressor(
        level=3, write_content_size=False, write_checksum=False,
        dict_data=zstandard.ZstdCompressionDict(b" ".join([LONG_WORDS, IDENTIFIERS, around]),
                                                dict_type=zstandard.DICT_TYPE_RAWCONTENT))
    return len(primed.compress(text[start:end].encode())) - len(primed.compress(b""))


def find_secrets(text: str) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, added bytes) of each secret, by start, then kind;
    positions count code points and ``end`` is exclusive."""
    lower = text.lower()
    spans = []
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    found = [(*s, added_bytes(text, *s[1:])) for s in spans]
    if any(word in lower for word in SENSITIVE):
        spans.sort(key=lambda s: s[1])
        passed = covered = 0  # spans that start before a string, and their greatest end
        for m in LONG.finditer(text):
            start, end = m.span()
            while passed < len(spans) and spans[passed][1] <= start:
                covered = max(covered, spans[passed][2])
                passed += 1
            if end <= covered or not NEARBY.search(text, max(0, start - REACH), start):
                continue
            added = added_bytes(text, start, end)
            if added >= INCOMPRESSIBLE * (end - start):
                found.append(("novel", start, end, added))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                            ("added_bytes", pa.int64())]))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id and ``secrets``, an array of (kind, start, end,
    added_bytes) ordered by start, then kind; empty for clean, empty and null
    texts. Kinds may overlap one another; matches of one kind never do,
    and ``novel`` spans never lie within others."""

    def columns(texts: list[str]) -> dict:
        rows = [[dict(zip(("kind", "start", "end", "added_bytes"), s)) for s in find_secrets(t)]
                for t in texts]
        return {"secrets": pa.array(rows, SPANS)}

    return map_texts(docs, columns, "secrets array<struct<kind string, start long, end long, "
                     "added_bytes long>>", id_col, text_col)


def mask_secrets(docs: DataFrame, mask: str = "[secret]", text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mask``; all
    rows, columns and clean texts stay as they are. Overlapping secrets
    become one mask, null texts stay null."""
    at = docs.columns.index(text_col)

    def clean(text: str | None) -> str | None:
        spans = find_secrets(text) if text else []
        if not spans:
            return text
        kept, last = [], 0
        for _, start, end, _ in spans:
            if start >= last:
                kept += [text[last:start], mask]
            last = max(last, end)
        return "".join([*kept, text[last:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in text_slices(batch, at)):
            texts = pa.array([clean(t) for t in part.column(at).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays(
                [texts if i == at else c for i, c in enumerate(part.columns)],
                names=part.schema.names)

    return docs.mapInArrow(run, docs.schema)
