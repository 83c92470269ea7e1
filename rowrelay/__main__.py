from rowrelay.cli import main

main()
