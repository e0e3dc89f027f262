"""Physical plan text of a DataFrame, as ``explain`` prints it."""

import contextlib
import io


def plan_text(df, mode: str = "formatted") -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode=mode)
    return buffer.getvalue()
