"""Feed presets: how the landed pages of each vendor feed become typed records.

A preset names the body layout (as DDL), the record path and the cleaning
steps; it holds no HTTP code.  All parsing is JVM-side ``from_json``.
"""
