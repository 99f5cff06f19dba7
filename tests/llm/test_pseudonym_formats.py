"""Further ways to write dates, phone numbers and credentials; all values are made up for the test."""

from __future__ import annotations

import datetime
import re

from pyspark.sql import functions as F

from tessera.llm import pseudonyms


def test_more_formats_are_replaced(spark):
    texts = ["born 12/31/1990 here", "call +49 30 12345678 now", 'api_key = "abcd1234efgh"', "token: zz99yy88xx", "password=hunter2secret",
             "token: whatever", "the password is secret: nothing", "13/13/1990 is no day", "31/12/1990"]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [r[0] for r in frame.select(pseudonyms.pseudonymised(F.col("text"), "k")).collect()]
    assert all(a != b and len(a) == len(b) for a, b in zip(found[:5], texts, strict=False)), found
    day = re.fullmatch(r"born (\d\d/\d\d/\d{4}) here", found[0])[1]
    assert datetime.datetime.strptime(day, "%m/%d/%Y").year // 100 == 19
    assert re.fullmatch(r"call \+49 \d\d \d{8} now", found[1])
    assert re.fullmatch('api_key = "[0-9a-f]{12}"', found[2])
    assert found[5:8] == texts[5:8] and found[8] != texts[8]
