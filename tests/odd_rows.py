"""Edge-case test data for each table.

All data is synthetic, including the deliberately malformed JSON, CSV and log lines.
"""

import json
import unicodedata
from datetime import datetime, timedelta

ABSENT = object()

SOUTHEAST_REGION = {"id": 3, "sigla": "SE", "nome": "Sudeste"}
STATE = {"id": 35, "sigla": "SP", "nome": "São Paulo", "regiao": SOUTHEAST_REGION}

# The last two names sort differently by code point than by UTF-16 code unit.
NAMES = [
    "Ribeirão Alto",
    unicodedata.normalize("NFD", "Ribeirão Alto"),
    "RIBEIRÃO ALTO",
    " Ribeirão Alto ",
    "",
    "null",
    'Vila "Nova", a \\ d\'Oeste',
    "duas\nlinhas\r\ne\tmais uma",
    "nul\x00 and\u2028separator",
    "\ufffd",
    "\U0001f30e",
]


def at(day: int, hour: int = 0, minute: int = 0, micros: int = 0) -> datetime:
    return datetime(2025, 3, day, hour, minute) + timedelta(microseconds=micros)


def as_json(fields: dict) -> str:
    return json.dumps(
        {k: v for k, v in fields.items() if v is not ABSENT}, ensure_ascii=False
    )


def make_member(municipio_id, nome="Aramina", state=STATE) -> dict:
    return {"id": municipio_id, "nome": nome, "UF": state}


def document(aglomeracao_id, members, nome="Aglomeração") -> dict:
    return {"id": aglomeracao_id, "nome": nome, "municipios": members}


def served(aglomeracao_id, municipio_id, **overrides) -> dict:
    return {
        "aglomeracao_id": aglomeracao_id,
        "aglomeracao_nome": "Aglomeração",
        "municipio_id": municipio_id,
        "municipio_nome": "Aramina",
        "uf_id": 35,
        "uf_sigla": "SP",
        "uf_nome": "São Paulo",
        "regiao_id": 3,
        "regiao_sigla": "SE",
        "regiao_nome": "Sudeste",
    } | overrides


def payload(reading_id=1, observed_at="2025-03-26T10:00:00Z", **overrides) -> bytes:
    fields = {
        "municipio_id": 1,
        "indicator_id": 101,
        "station_id": 7,
        "amount": 5,
    } | overrides
    return as_json(
        {"reading_id": reading_id, "observed_at": observed_at, **fields}
    ).encode()


def make_log_line(
    time, level="info", event="Loaded 5 rows", logger="flow.load", **extra
) -> str:
    timestamp = f"{time.isoformat()}Z" if isinstance(time, datetime) else time
    fields = {"timestamp": timestamp, "level": level, "event": event, "logger": logger}
    return as_json(fields | {"filename": "load.py", "lineno": 1} | extra)


INVALID_JSON_OBJECTS = [
    "",
    "  ",
    "null",
    "7",
    '"text"',
    "plain text",
    '[{"uf_id": 1}]',
    '{"uf_id": 1',
    '{"uf_id": 1} trailing',
    '{"uf_id": 1}}',
    '{"uf_id": 1}]}',
    '{"uf_id": 1}{"uf_id": 2}',
    '{"uf_id": 1},{"uf_id": 2}',
    "{'uf_id': 1}",
    '{"uf_id": 007}',
]

INVALID_INTS = ["5", "", 5.0, 1e20, True, [5], {"n": 5}, 2**31, -(2**31) - 1]

INVALID_TIMESTAMPS = [
    "2025-02-30T00:00:00Z",
    "2025-03-26T24:00:00Z",
    "2025-03-26T10:00:60Z",
    "2025-03-26T10:00:00",
    "2025-03-26 10:00:00Z",
    "2025-03-26T10:00:00.1234567Z",
    "2025-03-26T10:00:00Z\n",
    "2025-03-26",
    "",
    1742983200,
]

DOCUMENTS = [
    document(
        "00301",
        [make_member(1), make_member(2), make_member(2), None, make_member(None)],
    ),
    document("00301", [make_member(2, "Outro nome"), make_member(3, None, None)]),
    document("00301", [make_member(1), make_member(3, state=STATE | {"regiao": None})]),
    document(
        "301", [make_member(3), make_member(4, state=STATE | {"id": 41, "sigla": "sp"})]
    ),
    document("emptied", [make_member(5)]),
    document("emptied", []),
    document("nulled", None),
    document(None, [make_member(6)], nome=None),
    document("", [make_member(-(2**31)), make_member(2**31 - 1)]),
    document(
        "x" * 10, [make_member(7, "é" * 200, STATE | {"sigla": "\U0001f30e\U0001f30e"})]
    ),
    document("x" * 11, [make_member(8, "é" * 101), None], nome="n" * 201),
    document("padded", [make_member(9, state=STATE | {"sigla": "SP "})]),
    *(
        document(
            name,
            [
                make_member(
                    10, name, STATE | {"regiao": SOUTHEAST_REGION | {"nome": name}}
                )
            ],
            name,
        )
        for name in NAMES
    ),
]

BODIES = [
    json.dumps(DOCUMENTS),
    json.dumps(DOCUMENTS[:2], indent=2, ensure_ascii=False),
    json.dumps(
        [
            {
                "id": 301,
                "nome": True,
                "extra": None,
                "municipios": [{"id": 1, "uf": STATE}],
            }
        ]
    ),
    json.dumps(
        [{}, document("1", [{}, make_member(1, state={"regiao": {"Nome": "x"}})])]
    ),
    json.dumps(DOCUMENTS[0]),
    json.dumps(DOCUMENTS)[:-1],
    json.dumps(DOCUMENTS[:1]) + "]",
    json.dumps([document("1", {})]),
    json.dumps([document("1", "")]),
    json.dumps([document("1", [[make_member(1)]])]),
    json.dumps([document("1", [make_member(1, state=[STATE])])]),
    json.dumps([document("1", [make_member(1, state="")])]),
    *(
        json.dumps([DOCUMENTS[0], document("1", [make_member(value)])])
        for value in INVALID_INTS
    ),
    *["[]", " [ ] ", "[null]", "[1]", "[[]]", "[],[]", "null", "", None, "<html>"],
]

RESPONSES = [
    *((200, body) for body in BODIES),
    *((status, BODIES[1]) for status in (None, 304, 399, 400, 503)),
]

SERVED_ROWS = [
    *[served("00301", 1)] * 3,
    served("00301", 2, uf_id=None),
    served("00301", None),
    served("301", 2, uf_sigla="sp"),
    served("301", 3, municipio_nome=None),
    served("chained", 3, uf_sigla="SP ", regiao_id=99),
    served("alone", 99, regiao_id=None, aglomeracao_nome="n" * 40_000),
    served("emptied", 5),
    served("nulled", None),
    served("", -(2**31)),
    served("", 2**31 - 1),
    served(None, 1),
    {},
    {},
    *(served(name, 10, aglomeracao_nome=name, municipio_nome=name) for name in NAMES),
    *(served("named", 11, regiao_nome=name, regiao_id=4) for name in NAMES),
]

CSV_HEADER = ",".join(served(None, None))
CSV_RECORDS = [
    *["00301,Aglomeração,1,Aramina,35,SP,São Paulo,3,SE,Sudeste"] * 2,
    '00301,"Vila ""Nova"", a",+1,"ends with \\",-35, SP ,"",007,,null',
    '#1,a\\b,"2147483647",c,-2147483648,d,e,0,f,' + "g" * 10_000,
    ",,,,,,,,,",
    "",
    CSV_HEADER,
    "1,too,1,few",
    "1,a,1,b,1,c,d,1,e,too,many",
    "1,a,1,b,1,c,d,1,e,f,",
    *(
        f"1,a,{number},b,1,c,d,1,e,f"
        for number in ("x", "1.0", "1e3", " 1", "1 ", "+", 2**31)
    ),
]

NDJSON_RECORDS = [
    *(as_json(row) for row in SERVED_ROWS),
    json.dumps(dict(reversed(served("escaped", 1).items()))),
    as_json(served(301, 1, uf_sigla=ABSENT, UF_SIGLA="RJ")),
    as_json(
        served("extras", 1, flag=True, ratio=1, tags=[], place={}, mixed=1, void=None)
    ),
    as_json(served("extras", 2, ratio=0.5, tags=[1], place={"a": 1}, mixed=[1])),
    as_json(served("keys", 1) | {"a.b": 1, "a b": 2, "`": 3, "": 4, "É: OBJECT<": 5}),
    "  " + as_json(served("spaced", 1)) + " \r",
    *(as_json(served("mistyped", value)) for value in INVALID_INTS),
    *INVALID_JSON_OBJECTS,
]

FILES = {
    "a.csv": [CSV_HEADER, *CSV_RECORDS],
    "a again.csv": [CSV_HEADER, *CSV_RECORDS],
    "header_only.csv": [CSV_HEADER],
    "_odd/name.ndjson": NDJSON_RECORDS,
    "b.ndjson": NDJSON_RECORDS[:3],
    "ignored.ndjson.bak": NDJSON_RECORDS[:1],
}

ATTRS = [
    None,
    '{"channel": "app", "device": {"model": "vx", "battery": 19}, "tags": ["a", "b"]}',
    '{"channel": "\\u0061pp", "device": {"model": "vx", "battery": -1}, "tags": ["a"]}',
    '{"channel": 7, "device": {"model": null, "battery": 0}, "tags": []}',
    '{"Channel": "app", "device": {"battery": 3}, "tags": "a"}',
    '{"channel": 1.0, "device": {"model": {"b": 1, "a": "é"}, "battery": 1}, "tags": [[true]]}',
    '{"device": {"battery": 20}}',
    '{"device": {"battery": 3}} trailing',
    '[{"device": {"battery": 3}}]',
    *(json.dumps({"device": {"battery": value}}) for value in INVALID_INTS),
]

READINGS = [
    *[(1, at(10), at(10, 1), 1, 101, 7, 5, None)] * 2,
    (1, at(10), at(10, 1, micros=1), 1, 101, 7, None, None),
    (2, at(10, micros=-1), at(20), 1, 101, 8, 2**31 - 1, None),
    (3, at(17, micros=-1), at(20, micros=-1), 2, 101, 8, 2**31 - 1, None),
    (3, at(17, micros=-1), at(20, micros=-1), 2, 101, 9, 2**31 - 1, None),
    (4, at(25), at(25), 3, 102, None, None, None),
    (5, at(25, micros=-1), at(26, 10), 4, 999, 7, -3, None),
    (6, None, at(21), None, None, None, None, None),
    (-7, at(17), at(16), 99, None, 7, 0, None),
    (8, datetime(1, 1, 1), datetime(1969, 12, 31, 23, 59), 1, 102, 7, 1, None),
    (9, datetime(9999, 12, 31, 23, 30), at(5), 1, 102, 7, 1, None),
    (2**62, at(10, 5), at(22), 2**40, 101, 7, 1, None),
    *((10 + n, at(12), at(12), 10, 101, n, n, attrs) for n, attrs in enumerate(ATTRS)),
]

PAYLOADS = [
    *[payload()] * 2,
    payload(amount=6),
    payload(observed_at="2025-03-26T07:00:00.0-03:00", channel="app"),
    payload(
        5, "2025-03-24T23:59:59.999999Z", municipio_id=4, indicator_id=999, amount=-3
    ),
    payload(50, "2025-03-24T21:00:00-03:00", municipio_id=3, station_id=ABSENT),
    payload(51, "2025-03-25T05:44:59+05:45", municipio_id=None, channel=7),
    payload(2**63 - 1, municipio_id=99, indicator_id=ABSENT, amount=None, Amount=1),
    payload(2**63),
    payload(None),
    payload(ABSENT, ABSENT, amount="5"),
    payload(52, None),
    payload(52, station_id="not declared in the first version"),
    payload(53, note="ç").replace("ç".encode(), b"\xe7"),
    None,
    *(payload(54, amount=value) for value in INVALID_INTS),
    *(payload(55, value) for value in INVALID_TIMESTAMPS),
    *(text.encode() for text in INVALID_JSON_OBJECTS),
]

MESSAGES = [
    (n + n // 20, partition, at(26, 10), schema_id, None, value)
    for partition, schema_id in enumerate((21, 22, 23, 99, None))
    for n, value in enumerate(PAYLOADS)
]

_INITIAL_FIELDS = [("reading_id", "LONG", True), ("observed_at", "TIMESTAMP", True)]
_ADDED_FIELDS = [("station_id", "LONG", True), ("channel", "STRING", True)]

TASK_PATH = "job=carga/run=r1/task=load"

LOG_LINES = [
    ("main.log", make_log_line(at(23, 10))),
    ("main.log", make_log_line(at(23, 10, 5))),
    (
        "main.log",
        make_log_line(at(23, 10, 10, micros=1), "ERROR", "Connection: TIMED-out!"),
    ),
    (
        "main.log",
        make_log_line(
            "2025-03-23T07:14:59.999999-03:00", "Critical", "connection timed outs"
        ),
    ),
    ("main.log", make_log_line(at(23, 10, 15), "error", "reconnection timed out")),
    (
        "main.log",
        make_log_line(at(23, 10, 15), "error ", "connection\ntimed\tout", logger=None),
    ),
    ("main.log", make_log_line(at(25), None, "connection 2 timed out")),
    ("main.log", make_log_line(at(25), 40, 404, ABSENT)),
    ("main.log", make_log_line(at(25), "info", "")),
    ("main.log", make_log_line(ABSENT, ABSENT, None)),
    ("main.log", '{"event": "co\\u006enection timed out"}'),
    ("main.log", "{}"),
    *[("main.log", make_log_line(datetime(1969, 12, 31, 23, 50), "error"))] * 3,
    ("main.log", make_log_line(datetime(9999, 12, 31))),
    (f"{TASK_PATH}/attempt=1.log", make_log_line(at(23, 1), "error")),
    (f"{TASK_PATH}/attempt=01.log", make_log_line(at(23, 2))),
    (f"{TASK_PATH}/attempt=9.log", make_log_line(at(23, 3), "error")),
    (f"{TASK_PATH}/attempt=10.log", make_log_line(at(23, 4))),
    (f"{TASK_PATH}/attempt=11.log", "Traceback"),
    (f"{TASK_PATH}/attempt=1234567890.log", make_log_line(at(23, 5), "error")),
    (f"{TASK_PATH}/attempt=12.log\n", make_log_line(at(23, 5), "error")),
    (f"old/{TASK_PATH}/attempt=13.log", make_log_line(at(23, 5), "error")),
    (f"{TASK_PATH}2/attempt=1.log", make_log_line(None, "CRITICAL")),
    *(("odd.log", make_log_line(at(24), lineno=value)) for value in INVALID_INTS),
    *(("odd.log", make_log_line(value)) for value in INVALID_TIMESTAMPS),
    *(("odd.log", text) for text in INVALID_JSON_OBJECTS),
]

TEXTS = [
    None,
    "",
    " ... ",
    *["The cat WITH the hat, with_the-dog"] * 2,
    "there, without, thé",
    "con ber conber über 3con",
    "thé with \U0001d400 数据 ½ x²",
    "with " * 3_000 + "the",
    "w" * 50_000,
]

EDGE_CASE_TABLES = {
    "api_responses": [
        (n, f"https://api.example/{n % 9}", at(1 + n % 2), status, body)
        for n, (status, body) in enumerate(RESPONSES)
    ],
    "aglomeracao_docs": [
        {"record_id": n, "extracted_at": at(2 if n == 1 else 5), **fields}
        for n, fields in enumerate([*DOCUMENTS, *DOCUMENTS[1:4]])
    ],
    "served_rows": SERVED_ROWS,
    "drop_lines": [
        (1_000 * file_no + line_no, name, line_no, text)
        for file_no, (name, lines) in enumerate(FILES.items())
        for line_no, text in enumerate(lines, start=1)
    ],
    "municipios": [
        (1, "Aramina", 35, 100, "rural", "serra"),
        (2, "Aramina", None, None, "Rural", "serra"),
        (3, None, 35, 0, "serra", "rural"),
        (4, "Ribeiro", 77, 5, "mista", None),
        (10, "Ribeirão", 41, 5, "urbana", "litoral"),
        (2**40, "", 35, 5, None, "litoral"),
    ],
    "ufs": [
        (35, "SP", "São Paulo", 3),
        (41, "TT", "Território", None),
        (50, "VZ", "Vazio", 9),
    ],
    "regioes": [
        (3, "SE", "Sudeste"),
        (4, "S", "Sul"),
        (5, "V", "Vazia"),
        (2**40, "G", "Grande"),
    ],
    "indicators": [(101, "chuva", "clima", "mm"), (102, "outro", None, None)],
    "readings": READINGS,
    "topic_messages": MESSAGES + MESSAGES[:5],
    "schema_versions": [
        (21, "readings", 1, [*_INITIAL_FIELDS, ("amount", "INT", False)]),
        (
            22,
            "readings",
            2,
            [*_INITIAL_FIELDS, *_ADDED_FIELDS, ("amount", "INT", None)],
        ),
        (23, "other", 1, []),
    ],
    "log_lines": [(n, *line) for n, line in enumerate(LOG_LINES)] * 2,
    "documents": list(enumerate(TEXTS)),
}
