"""Charset decoding: replacement of bad bytes, JVM and Python routes."""

import pytest

from logweir.functions.charsets import collapse_replacements, decode_text, is_clean_text

CASES = [
    ("636166e9", "ISO-8859-1", "café"),
    ("d6d0cec4", "GBK", "中文"),
    ("00680069", "UTF-16", "hi"),
    ("fffe68006900", "UTF-16", "hi"),
    ("61ff62", "UTF-8", "a�b"),
    ("eda080", "UTF-8", "�"),
    ("e4b8ad", "utf-8", "中"),
]


@pytest.mark.parametrize("hexdata,charset,text", CASES)
def test_decode_text(spark, hexdata, charset, text):
    df = spark.createDataFrame([(bytes.fromhex(hexdata),)], "b binary")
    got = df.select(collapse_replacements(decode_text("b", charset)).alias("t")).first().t
    assert got == text


def test_null_body_stays_null(spark):
    df = spark.createDataFrame([(None,)], "b binary")
    assert df.select(decode_text("b", "GBK").alias("t")).first().t is None
    assert df.select(decode_text("b", "UTF-8").alias("t")).first().t is None


def test_clean_flags(spark):
    df = spark.createDataFrame([(bytes.fromhex("61ff62"),), (b"ok",), (bytes.fromhex("d6d0"),)], "b binary")
    utf8 = [r.c for r in df.select(is_clean_text("b", "UTF-8").alias("c")).collect()]
    gbk = [r.c for r in df.select(is_clean_text("b", "GBK").alias("c")).collect()]
    assert utf8 == [False, True, False]
    assert gbk == [False, True, True]
