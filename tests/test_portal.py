"""Listing pages, archive discovery, archive expansion and CSV members.

Pages, archives and file contents are made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest

from claimlake import queries as q

T = dt.datetime(2024, 6, 1)
BASE = "https://portal.test/pda/c1/"
ROOT = BASE + "balancos_trimestrais/"


def _page(links, extra=""):
    anchors = "\n".join(f'<a href="{h}">{h}</a>' for h in links)
    return f"<html><body><pre>{anchors}{extra}</pre></body></html>"


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


LEDGER_A = ("DATA;REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_INICIAL;VL_SALDO_FINAL\r\n"
            '2024-01-01;000001;411;"Eventos ""avisados""";1,00;  2,50 \r\n'
            "2024-01-01;000002;411;EVENTOS MÉDICOS;NA;n/d\r\n\r\n").encode("latin-1")
LEDGER_B = ("REG_ANS;DATA;DESCRICAO;CD_CONTA_CONTABIL;VL_SALDO_FINAL;VL_SALDO_INICIAL\n"
            "000003;2024-01-01;SINISTROS;41;7,00;1,00\n").encode("latin-1")
REGISTRY_CSV = (" Registro_ANS ;CNPJ;Razao_Social;UF\n"
                '000001;"11.222.333/0001-81";SAÚDE ALFA;SP\n'
                "000002;;BETA;\n").encode("utf-8")


@pytest.fixture(scope="module")
def portal(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("portal"))
    pages = [
        (ROOT, _page(["../", "2023/", "2024/", "2025/", "leiame.txt"],
                     '<!-- <a href="2099/">x</a> --><script>var a=\'<a href="9999/">\';</script>'
                     "<a name=top>top</a><A HREF='x.csv?a=1&amp;b=2'>q</A><a href=y.CSV>y</a>")),
        (ROOT + "2025/", _page(["1T2025.zip", "2/"])),
        (ROOT + "2025/2/", _page(["hidden.zip"])),
        (ROOT + "2024/", _page(["3/", "4/", "5/"])),
        (ROOT + "2024/4/", _page(["a.ZIP", "b.zip"])),
        (ROOT + "2024/3/", _page(["c.zip"])),
        (ROOT + "2023/", _page(["3T2023.zip", "4T2023.zip"])),
        (BASE + "cadastro_operadoras/", _page(["../", "leiame.pdf", "cadastro.csv"])),
    ]
    files = [
        (ROOT + "2025/1T2025.zip", "1T2025.zip", _zip({"1T2025.csv": LEDGER_A}), T),
        (ROOT + "2024/4/a.ZIP", "a.ZIP", _zip({"a.csv": LEDGER_B,
                                                "despesas/sub.csv": LEDGER_A,
                                                "Sinistros.xlsx": b"x"}), T),
        (ROOT + "2024/4/b.zip", "b.zip", _zip({"b.csv": LEDGER_A})[:40], T),
        (BASE + "cadastro_operadoras/cadastro.csv", "cadastro.csv", REGISTRY_CSV, T),
    ]
    spark.createDataFrame([(u, h, T) for u, h in pages],
                          "url string, html string, fetched_at timestamp") \
        .write.parquet(f"{folder}/portal_pages.parquet")
    spark.createDataFrame(files, "url string, file_name string, content binary, fetched_at timestamp") \
        .write.parquet(f"{folder}/portal_files.parquet")
    return folder


def test_every_chosen_archive_is_accounted_for(spark, portal):
    rows = {r.archive_url.rsplit("/", 1)[1]: r for r in q.landed_archive_reconciliation(spark, portal).collect()}
    assert {name: r.status for name, r in rows.items()} == {
        "1T2025.zip": "landed", "a.ZIP": "landed", "b.zip": "unreadable"}
    first = rows["1T2025.zip"]
    assert (first.lines, first.expense_lines, first.dropped_lines, first.zeroed_lines) == (2, 2, 0, 1)
    assert rows["b.zip"].lines == 0 and str(rows["b.zip"].valor_despesas) == "0.00"


def _statement(*lines: str) -> bytes:
    header = "DATA;REG_ANS;DESCRICAO;VL_SALDO_FINAL"
    return _zip({"s.csv": "\n".join([header, *lines]).encode("latin-1")})


@pytest.fixture(scope="module")
def two_crawls(spark, tmp_path_factory):
    """Two crawls of one portal and a third without a registry file; the second
    crawl has other totals for the same quarter."""
    folder = str(tmp_path_factory.mktemp("crawls"))
    pages, files = [], []
    archives = [["2024-01-01;000001;EVENTOS;10,00", "2024-04-01;000001;EVENTOS;5,00", "2024-01-01;000002;EVENTOS;9,00"],
                ["2024-01-01;000001;EVENTOS;7,00", "2024-01-01;000001;SINISTROS;1,00"],
                ["2024-01-01;000003;EVENTOS;2,00"]]
    registry = ("REGISTRO_OPERADORA;CNPJ;Razao_Social;UF\n000001;11222333000181;ALFA;SP\n"
                "000001;11222333000181;ALFA;SP\n000002;00000000000191;BETA;RJ\n").encode()
    for number, lines in enumerate(archives, start=1):
        base = f"https://portal.test/pda/c{number}/"
        root, cadastro = base + "balancos_trimestrais/", base + "cadastro_operadoras/"
        fetched = dt.datetime(2024, 6, number)
        pages += [(root, _page(["2024/"]), fetched), (root + "2024/", _page(["1.zip", "2.zip"]), fetched),
                  (cadastro, _page(["old.csv", "r.CSV"]), fetched)]
        files += [(root + "2024/1.zip", "1.zip", _statement(*lines), fetched)]
        if number < 3:
            files.append((cadastro + "r.CSV", "r.CSV", registry, fetched))
    spark.createDataFrame(pages, "url string, html string, fetched_at timestamp").write.parquet(
        f"{folder}/portal_pages.parquet")
    spark.createDataFrame(files, "url string, file_name string, content binary, fetched_at timestamp").repartition(
        3).write.parquet(f"{folder}/portal_files.parquet")
    return folder


def test_statistics_of_each_crawl_alone(spark, two_crawls, tmp_path):
    from claimlake.plans.crawls import crawl_statistics
    from claimlake.sources import tables
    folder = str(tmp_path)
    rows = crawl_statistics(tables.portal_pages(spark, two_crawls), tables.portal_files(spark, two_crawls), folder)
    got = {(r.root_url[24:26], r.razao_social): (float(r.total_despesas), r.media_trimestral, r.rank)
           for r in rows.collect()}
    # Registration 000001 is listed twice, so its quarters count twice.
    assert got == {("c1", "ALFA"): (30.0, 7.5, 1), ("c1", "BETA"): (9.0, 9.0, 2), ("c2", "ALFA"): (16.0, 8.0, 1)}
    missing = spark.read.parquet(f"{folder}/problems").collect()
    assert sorted(r.archive_url[-5:] for r in missing) == ["2.zip"] * 3
    assert [r.root_url[24:26] for r in spark.read.parquet(f"{folder}/without_registry").collect()] == ["c3"]


def test_a_newer_crawl_replaces_an_older_one(spark, two_crawls):
    got = {(r.registro_ans, r.trimestre): (float(r.valor_despesas), r.root_url[24:26], r.crawls)
           for r in q.merged_crawl_expenses(spark, two_crawls).collect()}
    assert got == {("000001", 1): (8.0, "c2", 2), ("000001", 2): (5.0, "c1", 1),
                   ("000002", 1): (9.0, "c1", 1), ("000003", 1): (2.0, "c3", 1)}


def test_refresh_publishes_what_the_archives_say(spark, two_crawls, tmp_path):
    from claimlake.plans.publishing import read_published
    from claimlake.plans.refresh import full_refresh
    from claimlake.sources import tables
    from fixtures import write_tables
    lake = write_tables(spark, str(tmp_path / "lake"))
    summary = full_refresh(tables.portal_pages(spark, two_crawls), tables.portal_files(spark, two_crawls),
                           tables.operator_registry(spark, lake), tables.ledger_lines(spark, lake),
                           str(tmp_path / "run")).collect()
    assert [r.step for r in summary][-1] == "published_operator_profiles"
    totals = {(r.razao_social, r.uf): float(r.total_despesas)
              for r in read_published(spark, str(tmp_path / "run" / "despesas_estatisticas")).collect()}
    # 8 for the first and 5 for the second quarter from the archives, 300 for the third from the lake.
    assert totals[("SAÚDE ALFA", "SP")] == 313.0
