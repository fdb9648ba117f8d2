"""Settings that the library chooses for a session."""

from __future__ import annotations

from carestar.session import compile_generated_code

LIMIT = "spark.sql.codegen.hugeMethodLimit"


def test_long_generated_code_is_compiled_unless_the_session_has_its_own_limit(spark):
    session = spark.newSession()
    compile_generated_code(session)
    assert session.conf.get(LIMIT) == "8000"
    session.conf.set(LIMIT, "20000")
    compile_generated_code(session)
    assert session.conf.get(LIMIT) == "20000"
