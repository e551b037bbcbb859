"""Reading sources: CSV exports, aliases, absent tables and row caps."""

from __future__ import annotations

import os
import tracemalloc
import zipfile

from lookout.operators import features as fe
from lookout.sources import archives
from lookout.sources.archives import NULL_TOKEN, route
from lookout.sources.staging import read_csv_sources, read_uploads, stage_archives
from lookout.sources.tables import LogSources, capped, normalize_columns, read_sources, read_table
from tests.conftest import data_dir


def _rows(df):
    return {(r.domain, r.key, tuple(round(x, 9) for x in r.features)) for r in df.collect()}


def test_csv_exports_round_trip(spark, tmp_path):
    base = data_dir("sf0.001")
    src = read_sources(spark, base)
    names = {"logon": "CERT/r1/Logon.csv", "file": "CERT/file.csv", "device": "CERT/DEVICE.csv",
             "auth": "LANL/auth.csv", "email": "ENRON/emails.csv"}
    for kind, df in src.present().items():
        (
            df.coalesce(1).write.option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .option("escape", '"').option("nullValue", NULL_TOKEN)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(str(tmp_path / "out" / kind))
        )
        part = next(p for p in os.listdir(tmp_path / "out" / kind) if p.endswith(".csv"))
        target = tmp_path / "upload" / names[kind]
        target.parent.mkdir(parents=True, exist_ok=True)
        os.link(tmp_path / "out" / kind / part, target)
    back = read_csv_sources(spark, str(tmp_path / "upload"))
    assert set(back.present()) == {"logon", "file", "device", "auth", "email"}
    want = _rows(fe.weekly_feature_table(fe.domain_features(src)))
    got = _rows(fe.weekly_feature_table(fe.domain_features(back)))
    assert got == want


def test_routing_and_aliases(spark):
    assert route("x/CERT/LOGON.csv") == "logon" and route("a/emails.CSV") == "email" and route("notes.txt") is None
    df = spark.createDataFrame([("a", "b", "c")], "Date string, date string, sender string")
    out = normalize_columns(df, "email")
    # A canonical name already present wins; the alias is set aside, not merged.
    assert "date" in out.columns and "from" in out.columns


def test_absent_table_and_cap(spark, tmp_path):
    assert read_table(spark, str(tmp_path), "auth") is None
    src = read_sources(spark, data_dir("sf0.001"))
    assert capped(src.logon, 10).count() == 10
    only_mail = LogSources(email=src.email)
    assert list(fe.domain_features(only_mail)) == ["ENRON"]


def test_every_archive_member_is_read_by_a_task_of_its_own(spark, tmp_path):
    """Made-up uploads: members with rows, with a header only and with nothing at all."""
    members = {
        "a/logon.csv": 'user,time,activity,pc\nu1,2025-01-06 09:00:00,Logon,"p\n1"\n\\N,2025-01-06 10:00:00,"",p2\n',
        "b/LOGON.CSV": "time,user\n2025-01-07 09:00:00,u2\n",
        "device.csv": "user,time,action\n",
        "file.csv": "",
        "notes.txt": "user\nx\n",
    }
    (tmp_path / "deep").mkdir()
    with zipfile.ZipFile(tmp_path / "deep" / "logs.ZIP", "w") as packed:
        for name, text in members.items():
            packed.writestr(name, text)
    (tmp_path / "emails.csv").write_text("")
    staged = stage_archives(spark, str(tmp_path))
    assert staged.rdd.getNumPartitions() == 4
    src = read_uploads(spark, str(tmp_path))
    assert set(src.present()) == {"logon", "file", "device", "email"}
    assert [src.get(k).count() for k in ("logon", "file", "device", "email")] == [3, 0, 0, 0]
    rows = {(r.user, r.pc, r.activity) for r in src.logon.collect()}
    assert rows == {("u1", "p\n1", "Logon"), (None, "p2", ""), ("u2", None, None)}
    assert list(fe.domain_features(src)) == ["CERT", "ENRON"]


def test_folder_without_archives(spark, tmp_path):
    assert stage_archives(spark, str(tmp_path)).count() == 0
    assert read_uploads(spark, str(tmp_path)).present() == {}


def test_archive_members_are_read_in_small_parts(tmp_path):
    """Thirty megabytes of made-up mails, of which only a few are held at once."""
    with zipfile.ZipFile(tmp_path / "a.zip", "w", zipfile.ZIP_DEFLATED) as packed:
        with packed.open("emails.csv", "w") as member:
            member.write(b"file,message\n")
            for i in range(30_000):
                member.write(b"m%d,%s\n" % (i, b"made up " * 125))
    reader = archives.MemberReader(str(tmp_path))
    (member,) = reader.partitions()
    tracemalloc.start()
    numbers = [n for batch in reader.read(member) for n in batch["row_no"].to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert numbers == list(range(-1, 30_000))
    assert peak < 25e6
