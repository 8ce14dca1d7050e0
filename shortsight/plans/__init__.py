"""The jobs: one function per table or report, composed from the operators.

Pure transforms take DataFrames; ``run_*`` functions take a session and the folder
holding the raw tables, read them with their declared schemas and return the
result (writing it first where the table is persisted).
"""
