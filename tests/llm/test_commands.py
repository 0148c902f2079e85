from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from clickloom.llm.cli import COMMANDS, main
from tests.llm.corpora import DOCS_SCHEMA


def test_command_accepts_tables_and_options_and_does_not_overwrite_output(
    spark, table, tmp_path
):
    docs_path, benchmark_path, output_path = (
        str(tmp_path / name) for name in ("docs", "items", "clean")
    )
    table(DOCS_SCHEMA, (1, "a b c d"), (2, "a b x d")).write.parquet(docs_path)
    table("item_id long, text string", (1, "z a b c")).write.parquet(benchmark_path)
    main(
        [
            "decontaminate",
            docs_path,
            output_path,
            "--benchmark",
            benchmark_path,
            "--window",
            "3",
        ]
    )
    with pytest.raises(AnalysisException, match="already exists"):
        main(["decontaminate", docs_path, output_path, "--benchmark", benchmark_path])
    assert spark.read.parquet(output_path).collect() == [(2, "a b x d")]


@pytest.mark.parametrize("command", COMMANDS)
def test_help_includes_command_docstring(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__ in " ".join(capsys.readouterr().out.split())
