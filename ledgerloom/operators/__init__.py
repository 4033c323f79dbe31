"""DataFrame -> DataFrame steps of the posting flow and the reports built on it."""
