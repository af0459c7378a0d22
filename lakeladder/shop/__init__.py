"""The book shop's pipeline: its rules, lookups and jobs, built on the generic stages."""
