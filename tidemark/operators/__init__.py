"""DataFrame -> DataFrame operators over logs, ledgers and offset stores."""
