"""The end-to-end staffing report pipeline and supplementary exports."""
