"""Column-level functions: header names, parsing, rates and stable ids.

All of them build JVM-side ``Column`` expressions, so they stay inside
whole-stage code generation; none of them runs Python per row.
"""
