"""Extraction rules on small hand-written pages. All page content here is made
up for the tests."""

from __future__ import annotations

import datetime as dt

DAY = dt.date(2026, 3, 1)

RESULT_PAGE = """<html><body>
<table><tr><td>Race 3 - 1200M</td></tr>
<tr><td>Class 4 - 1200M - (60-40)</td><td>Going :
 good to firm</td></tr><tr><td>Course : TURF - "C+3" COURSE</td></tr></table>
<table>
<tr><td>Pla.</td><td>Horse No.</td><td>Horse</td></tr>
<tr><td> 1 </td><td>7</td><td>FAST ONE (K101)</td><td>A Rider</td><td>B Trainer</td><td>120</td><td>1100</td>
    <td>3</td><td>-</td><td>1 1 1</td><td>1:09.85</td><td>3.4</td><td>extra</td></tr>
<tr><td>WV</td><td>9</td><td>SLOW ONE (K102)</td><td>C Rider</td><td>D Trainer</td><td>---</td></tr>
</table>
<script>var x = "Going : SOFT";</script>
</body></html>"""

ABANDONED_PAGE = "<html><body><p>Race abandoned</p><table><tr><td>Notice</td></tr></table></body></html>"

CARD_PAGE = """<html><body>
<p>Race 2 Class 3 - 1650m  ALL WEATHER  B+2 Course  GOOD TO YIELDING</p>
<table><tr><th>No.</th><th>Last</th><th>Horse</th><th>Draw</th><th>Wt.</th><th>Jockey</th><th>Trainer</th>
<th>Win</th><th>Place</th></tr>
<tr><td>1</td><td>x</td><td>Bright Star</td><td>4</td><td>126</td><td>J Doe (-3)</td><td>T One</td><td>4.5</td>
    <td>1.8</td></tr>
<tr><td>2</td><td>x</td><td>Field</td><td>5</td><td>120</td><td>K Roe</td><td>T Two</td><td>--</td><td>--</td></tr>
<tr><td>R1</td><td>x</td><td>Reserve</td><td>6</td><td>118</td><td>L Poe</td><td>T Three</td><td>9</td><td>3</td></tr>
<tr><td>3</td><td>x</td><td>Dark Horse</td><td>x</td><td>2</td><td>M Soe (-5)</td></tr>
<tr><td>4</td><td>x</td></tr>
</table></body></html>"""


ODD_RESULT_PAGE = """<html><body>
<table><tr><td>Class&nbsp;3 - 1650M
 - Handicap</td></tr><tr><td>GOING : Yielding</td><td>COURSE : ALL WEATHER TRACK</td></tr></table>
<table><tr><td>Pla.</td></tr>
<tr><td>&nbsp;2 DH&nbsp;</td><td>4</td><td>R&amp;B STAR (Z9)</td><td>A&nbsp;Rider (-2)</td>
    <td><table><tr><td>inner</td></tr></table></td></tr>
<tr></tr>
</table></body></html>"""


def test_ingest_reports_rows_that_break_store_rules(spark):
    import tempfile

    from paddock.plans import cards
    from paddock.sources import store
    from paddock.sources.schemas import schema

    long_name = "X" * 120 + " (K1)"
    page = RESULT_PAGE.replace("FAST ONE (K101)", long_name)
    pages = spark.createDataFrame([(DAY, "ST", 3, "u3", page), (DAY, "ST", 4, "u4", RESULT_PAGE)],
                                  "race_date date, course string, race_no int, url string, html string")
    results = spark.createDataFrame([], schema("race_results"))
    calendar = spark.createDataFrame([(7, DAY)], "id int, RaceDate date")
    rows = cards.ingest_rows(pages, results, calendar, None)
    base = tempfile.mkdtemp(prefix="ingest-")
    loaded = store.append_results(spark, rows, base)
    rejected = spark.read.parquet(f"{base}/rejected")
    assert loaded.count() == 3 and rejected.count() == 1
    bad = rejected.first()
    assert (bad.reason, bad.race_no, bad.raceDateId) == ("too_long:horse", 3, 7)
    assert loaded.select("id").distinct().count() == 3
