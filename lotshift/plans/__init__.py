"""The analysis stages and reports as DataFrame-to-DataFrame functions."""
