"""Parsing raw attendee CSV lines."""

from tablewise.operators import tracing
from tablewise.functions.status import is_sick
from tablewise.sources.event_csv import parse_event_lines, split_event_lines_plain

from .conftest import rows

# Made-up upload lines for the test, several deliberately malformed.
LINES = [
    "id,name,table_i,test",
    '1,"Bo ""B"", Jr",10, SICK',
    " 07 , Ann ,  , not-sick ",
    "8,Cy,10,sick,extra",
    "9,Di,10",
    "",
    "n/a,Ed,10,sick",
    '10,"unclosed,10,sick',
    "11,Flo,x1,sick",
    ",Gus,10,sick",
    "12,Hal,10,",
    ",,,",
]


def _files(spark):
    data = [(i, "up/a.csv", i + 1, line) for i, line in enumerate(LINES)]
    data.append((100, "up/b.csv", 1, "id,name,table_i,test"))
    data.append((101, "up/b.csv", 2, "13,Ivy,10,not-sick"))
    return spark.createDataFrame(data, "line_id long, path string, line_no int, line string")


def test_parse_good_lines(spark):
    good, bad = parse_event_lines(_files(spark))
    assert rows(good) == [
        (1, 'Bo "B", Jr', 10, "SICK", "up/a.csv", 2),
        (7, "Ann", None, "not-sick", "up/a.csv", 3),
        (12, "Hal", 10, None, "up/a.csv", 11),
        (13, "Ivy", 10, "not-sick", "up/b.csv", 2),
    ]
    assert sorted(r.line_no for r in bad.collect()) == [4, 5, 6, 7, 8, 9, 10, 12]
    assert good.count() + bad.count() + 2 == len(LINES) + 2


def test_exposure_from_parsed_lines(spark):
    good, _ = parse_event_lines(_files(spark))
    exposed = tracing.exposed_attendees(good.drop("path", "line_no"),
                                        sick=is_sick("test", trim_controls=False))
    assert sorted(r.id for r in exposed.collect()) == [12, 13]
    health = {r.table_i: r.flag for r in tracing.table_health(good, trim_controls=False).collect()}
    assert health == {10: "concern", None: "healthy"}


def test_plain_split(spark):
    got = {r.line_id: (r.fields, r.n_fields) for r in split_event_lines_plain(_files(spark)).collect()}
    assert got[1] == (["1", '"Bo ""B""', ' Jr"', "10", " SICK"], 5)
    assert got[5] == ([""], 1)
    assert got[11] == ([], 0)
    assert got[10] == (["12", "Hal", "10"], 3)


def test_quotes_inside_a_field_and_tabs(spark):
    # Made-up lines; only spaces are trimmed, and quotes protect commas wherever they are.
    lines = ['2,Bo "B, Jr",10,sick', "3,Cy,10,\tsick", '4, "Di, E" ,10," sick "', '5,"",10,""']
    files = spark.createDataFrame([(i, "up/c.csv", i + 2, line) for i, line in enumerate(lines)],
                                  "line_id long, path string, line_no int, line string")
    good, bad = parse_event_lines(files)
    assert [r[:4] for r in rows(good)] == [(2, 'Bo "B, Jr"', 10, "sick"), (3, "Cy", 10, "\tsick"),
                                           (4, "Di, E", 10, "sick"), (5, None, 10, None)]
    assert bad.count() == 0


def test_plain_split_keeps_a_carriage_return(spark):
    files = spark.createDataFrame([(1, "a", 1, "a,b,,\r")], "line_id long, path string, line_no int, line string")
    assert split_event_lines_plain(files).first().fields == ["a", "b", "", "\r"]
