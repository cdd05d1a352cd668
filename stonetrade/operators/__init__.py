"""Analytics operators, implemented as DataFrame transformations.

An argument named `fact` is the export fact table. Operators that only sum its measures accept any
DataFrame with the required columns, such as silver exports or a coarser aggregate, and return the
same result. Operators that count or return fact rows document this.
"""
