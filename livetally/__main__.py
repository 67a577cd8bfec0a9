from livetally.cli import main

main()
