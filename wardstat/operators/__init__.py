"""DataFrame operators: relational building blocks and run auditing."""
