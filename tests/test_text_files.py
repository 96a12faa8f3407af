"""The session job on plain files: text logs, blocklist and suffix list. All lines are made up for the tests."""

from __future__ import annotations

from logweave.plans import job


def _line(time: str, host: str, user: str = "ada") -> str:
    return f"2026/03/05 {time} from 192.0.2.1:5000 accepted tcp:{host}:443 [in >> out] email: {user}"


def test_sessions_from_text_files(spark, tmp_path):
    folder = tmp_path / "log" / "node=node-01"
    folder.mkdir(parents=True)
    lines = [_line("10:00:00.000000", "www.site.zz"), _line("10:00:10.000000", "img.site.zz"), _line("10:00:10.000000", "img.site.zz"),
             _line("10:00:40.000000", "site.zz"), _line("10:00:42.500000", "site.zz"),
             _line("10:00:00.000000", "blocked.zz"), _line("10:00:05.000000", "blocked.zz"),
             "2026/03/05 10:00:00 from 192.0.2.1:5000 rejected"]
    # Half of the lines end at CR LF or CR, as files from other systems do.
    (folder / "access.log").write_bytes("".join(x + end for x, end in zip(lines, ["\n", "\r\n", "\r", "\r\n"] * 2)).encode())
    (tmp_path / "suffixes.dat").write_bytes(b"// a comment\r\nzz\r\n// ===BEGIN PRIVATE DOMAINS===\r\nsite.zz\r\n")
    (tmp_path / "noise.txt").write_bytes(b" blocked.zz \r\r")
    found = job.build_sessions_from_files(spark, str(tmp_path / "log"), str(tmp_path / "no-cache.json"), str(tmp_path / "noise.txt"),
                                          str(tmp_path / "suffixes.dat")).orderBy("session_start").collect()
    assert [(r["email"], r["clear_names"], r["session_id"], r["requests"]) for r in found] == [
        ("ada", "site.zz", 0, 3), ("ada", "site.zz", 1, 2)]
