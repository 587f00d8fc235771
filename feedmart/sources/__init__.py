"""Reading the feed tables and the stored warehouse; writing warehouse areas."""
