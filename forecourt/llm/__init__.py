"""Operators that turn a web crawl into training data for language models.

Each module contains either one operator, implemented as DataFrame functions, or a shared helper.
`queries` applies the operators to a directory of tables. Nothing else in the library imports this
package.

Unless documented otherwise, null text is treated as an empty string, empty input produces empty
output, and columns that an operator does not reference are ignored or passed through unchanged.
"""
