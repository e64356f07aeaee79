"""End-to-end jobs over a folder of warehouse tables, one function per dataset or report."""
