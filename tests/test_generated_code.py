"""The code that Spark generates for reports must be small enough for the JVM to compile."""

import re

from tidemark.operators.reports import archive_reports
from tidemark.sources.responses import decode_responses

#: Methods with more bytes of code than this are only ever interpreted.
COMPILED = 8000


def test_report_code_is_compiled(spark, capsys):
    polls = decode_responses(spark.createDataFrame([(1, '{"features": []}')], "response_id long, body string"))
    features = polls.selectExpr("response_id", "posexplode(features) as (pos, feature)")
    archive_reports(features, ["response_id"], with_attributes=True, with_fingerprint=True).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= COMPILED
