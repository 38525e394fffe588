"""The edge-case golden input: 19 made-up request lines and their 11 report rows."""

from hourtally.plans import jobs
from tests.plain_parsers import FIELDS

GOLDEN_DIR = "raw/dateUTC=2024-01-01/hourUTC=09"

# Made up for the test: every line probes one parsing or report rule.
GOLDEN_LINES = [
    '1700000000001,7,a.example,u1,192.0.2.1,1YN,0,1,,US,CA,desktop,Chrome,100.0,false,web',
    '1700000000002,7,a.example,u1,192.0.2.1,1YN,0,3,,US,CA,desktop,Chrome,100.0,FALSE,web,h1,dc1',
    '1700000000003,7,a.example,u2,192.0.2.2,1YN,0,2,,US,TX,desktop,chrome,101.0,false,web,h1,dc1,extra',
    ',7,a.example,u2,192.0.2.2,1YN,0,0,,US,TX,desktop,Chrome,101.0,false,web,h1,dc1',
    '1700000000005,7,a.example,u1,192.0.2.1,1YN,0,9,BOUNCE,US,CA,desktop,Chrome,100.0,false,web,h1,dc1',
    '1700000000006,,a.example,u1,192.0.2.1,1YN,0,9,,US,CA,desktop,Chrome,100.0,false,web,h1,dc1',
    '1700000000007,  ,a.example,u1,192.0.2.1,1YN,0,9,,US,CA,desktop,Chrome,100.0,false,web,h1,dc1',
    '1700000000008,7,a.example,u1,192.0.2.1,1YN,0,9',
    '1700000000009,7,a.example,u1,192.0.2.1,1YN,0,4,bounce,US,CA,desktop,Chrome,100.0,false,web,h1,dc1',
    '1700000000010,7,a.example,u1,192.0.2.1,1YN,0,2,"BOUNCE,GEO",US,CA,desktop,Chrome,100.0,false,web,h1,dc1',
    '1700000000011,7,a.example,u1,192.0.2.1,1YN,0,1, ,US,CA,desktop,Chrome,100.0,false,web,h1,dc1',
    '1700000000012,7,a.example,u1,192.0.2.1,1YN,0,,,US,CA,desktop,Chrome,100.0,true,web,h1,dc1',
    '1700000000013,7,a.example,u1,192.0.2.1,1YN,0,2.9,,US,CA,desktop,Chrome,100.0,,web,h1,dc1',
    '1700000000014,7,a.example,u1,192.0.2.1,1YN,0,1,,US,CA,desktop,Chrome,100.0,yes,web,h1,dc1',
    '1700000000015, 7,a.example,u1,192.0.2.1,1YN,0,1,,US,CA,desktop,Chrome,100.0,false,web,h1,dc1',
    '1700000000016,8,b.example,,192.0.2.3,1NN,1,2,,DE,BE,mobile,NoSuchBrowser,1.0,true,"say ""hi""",h2,dc2',
    '1700000000017,8,b.example,,192.0.2.4,1NN,1,5,,DE,BE,mobile,,,true,"say ""hi""",h2,dc2',
    '1700000000018,9,c.example,u3,192.0.2.5,1YN,0,1,',
    '1700000000019,7,a.example,u1,192.0.2.1,1YN,0,abc,GEO,US,CA,desktop,Chrome,100.0,false,web,h1,dc1',
]

EXPECTED = {
    ("7", "a.example", "US", "desktop", "Chrome", "CL", "web", "", 4, 4, 3, 5, 6),
    ("7", "a.example", "US", "desktop", "Chrome", "CL", "web", "bounce", 1, 0, 0, 4, 4),
    ("7", "a.example", "US", "desktop", "Chrome", "CL", "web", "BOUNCE,GEO", 1, 0, 0, 2, 2),
    ("7", "a.example", "US", "desktop", "Chrome", "CL", "web", " ", 1, 1, 1, 1, 1),
    ("7", "a.example", "US", "desktop", "Chrome", "C", "web", "", 1, 1, None, None, None),
    ("7", "a.example", "US", "desktop", "Chrome", "U", "web", "", 1, 1, 1, 2, 2),
    ("7", "a.example", "US", "desktop", "Chrome", None, "web", "", 1, 1, 1, 1, 1),
    (" 7", "a.example", "US", "desktop", "Chrome", "CL", "web", "", 1, 1, 1, 1, 1),
    ("8", "b.example", "DE", "mobile", "Other", "C", 'say "hi"', "", 2, 2, 2, 5, 7),
    ("9", "c.example", None, None, "Other", "U", None, "", 1, 1, 1, 1, 1),
    ("7", "a.example", "US", "desktop", "Chrome", "CL", "web", "GEO", 1, 0, 0, None, None),
}


def test_golden_report(spark):
    lines = spark.createDataFrame([(GOLDEN_DIR, l) for l in GOLDEN_LINES], "dir string, line string")
    rows = jobs.report_from_lines(lines).collect()
    assert {r.qtime for r in rows} == {"2024-01-01 09:00:00.0"}
    got = {tuple(r)[1:] for r in rows}
    assert len(rows) == 11
    assert got == EXPECTED


def test_header_and_blank_lines(spark):
    lines = spark.createDataFrame(
        [(GOLDEN_DIR, GOLDEN_LINES[0]), (GOLDEN_DIR, ""), (GOLDEN_DIR, ",".join(FIELDS) + "\r")],
        "dir string, line string",
    )
    rows = jobs.report_from_lines(lines).collect()
    # The blank line has a missing reason and is dropped; the header is one ineligible request.
    assert len(rows) == 2
    header = [r for r in rows if r.pid == "pid"][0]
    assert (header.total_requests, header.total_eligible_requests, header.total_partner_uids_count) == (1, 0, None)
