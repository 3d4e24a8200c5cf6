"""DataFrame -> DataFrame operators: flags, evidence, reports, diagnostics, profiles."""
